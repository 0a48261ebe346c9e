"""Exact top-k inner-product search with two cover trees.

Queries and data are both indexed.  A pair of tree nodes is dropped when even
the best pair inside it, bounded by the two covering radii, scores below the
worst kth score of the node's queries; all other pairs are opened, and leaves
are scored as one matrix product.  Pruning never changes the result.

On Spark the data is dealt to cells around centres that lie far apart, the top
nodes of one tree over all data.  A first search in its nearest cell gives each
query a score to beat, and it then visits only the cells whose bound reaches it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.session import cut_lineage

DATA_BLOCK, QUERY_BLOCK = 8192, 1024
LEAF, CENTRES = 64, 8
CELL, MOST_CELLS = 2048, 1024  # vectors that a cell should hold, while there are no more cells than this
DRAWN = 8  # vectors drawn for each cell to choose centres from; a cluster that the draw misses only costs visits


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; a leaf has no children."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None, centre: int = 0) -> Node:
    """A tree whose nodes cover their points; each level picks its centres farthest first, its own centre among them."""
    points = np.arange(len(vectors)) if points is None else points
    distance = np.linalg.norm(vectors[points] - vectors[centre], axis=1)
    node = Node(points, vectors[centre], float(distance.max()))
    if len(points) <= LEAF or node.radius == 0:
        return node
    nearest, owner, centres = distance, np.zeros(len(points), int), [centre]
    while len(centres) < CENTRES and nearest.max() > node.radius / 2:
        centres.append(points[int(nearest.argmax())])
        new = np.linalg.norm(vectors[points] - vectors[centres[-1]], axis=1)
        owner[new < nearest] = len(centres) - 1
        nearest = np.minimum(new, nearest)
    node.children = [cover_tree(vectors, points[owner == i], c) for i, c in enumerate(centres)]
    return node


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without rounding."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def dual_tree_search(query_ids, queries, data_ids, data, k: int, floor=None) -> list[tuple]:
    """(query_id, vec_id, score) of each query's k best data vectors, ties to the smaller id, never itself.

    Vectors that score below a query's ``floor`` may be left out.
    """
    floor = np.full(len(queries), np.iinfo(np.int64).min) if floor is None else floor
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    norm = np.linalg.norm

    def bound(q: Node, d: Node) -> float:
        top = q.centre @ d.centre + q.radius * norm(d.centre) + d.radius * norm(q.centre) + q.radius * d.radius
        return top + 1e-9 * (abs(top) + 1)

    def visit(q: Node, d: Node) -> None:
        if bound(q, d) < np.maximum(best[q.points, -1], floor[q.points]).min():
            return
        if d.children and (not q.children or len(d.points) >= len(q.points)):
            for child in sorted(d.children, key=lambda c: -bound(q, c)):
                visit(q, child)
        elif q.children:
            for child in q.children:
                visit(child, d)
        else:
            scores = np.hstack([best[q.points], _products(queries[q.points], data[d.points])])
            ids = np.hstack([best_ids[q.points], np.broadcast_to(data_ids[d.points], (len(q.points), len(d.points)))])
            scores[:, k:][ids[:, k:] == query_ids[q.points][:, None]] = np.iinfo(np.int64).min
            order = np.lexsort((ids, -1 - scores))[:, :k]  # -1 - x turns the order round without overflow
            best[q.points] = np.take_along_axis(scores, order, 1)
            best_ids[q.points] = np.take_along_axis(ids, order, 1)

    visit(cover_tree(queries), cover_tree(data))
    found = best > np.iinfo(np.int64).min
    return list(zip(np.repeat(query_ids, found.sum(axis=1)), best_ids[found], best[found]))


@dataclass
class Cells:
    """The centres of the cells for each length of vector, how far each cell reaches, and its number of vectors."""

    centres: dict[int, np.ndarray]
    radius: dict[int, np.ndarray] = field(default_factory=dict)
    rows: dict[int, np.ndarray] = field(default_factory=dict)

    def nearest(self, v: np.ndarray) -> tuple[int, float]:
        gaps = np.linalg.norm(self.centres.get(len(v), np.zeros((1, len(v)))) - v, axis=1)
        return int(gaps.argmin()), float(gaps.min())

    def bounds(self, v: np.ndarray) -> np.ndarray:
        """The highest inner product that ``v`` can have in each cell of its length; empty cells have none."""
        centres, radius, size = self.centres.get(len(v), np.zeros((1, len(v)))), self.radius[len(v)], np.linalg.norm(v)
        return centres @ v + size * radius + 1e-9 * (size * (np.linalg.norm(centres, axis=1) + np.maximum(radius, 0)) + 1)

    def promising(self, v: np.ndarray, k: int) -> int:
        """The cell with the highest bound of those likely to hold k other vectors, or the largest cell."""
        rows = self.rows[len(v)]
        return int(np.where(rows > 2 * k, self.bounds(v), -np.inf).argmax() if rows.max() > 2 * k else rows.argmax())


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to n different vectors, each the farthest from those before it."""
    chosen, gaps = [0], np.linalg.norm(vectors - vectors[0], axis=1)
    while len(chosen) < n and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
    return vectors[chosen]


def _cells(rows: DataFrame) -> tuple[DataFrame, Cells, DataFrame]:
    """``rows`` with their cell, saved; the cells; and each cell's number of rows (at most ``MOST_CELLS`` for most lengths)."""
    spark = rows.sparkSession
    wanted = min(MOST_CELLS, -(-rows.count() // CELL))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DRAWN * wanted).select("dim", "v").toPandas()
    cells = Cells({int(dim): far_apart(np.stack(part), -(-wanted * len(part) // len(drawn))) for dim, part in drawn.groupby("dim")["v"]})
    shared = spark.sparkContext.broadcast(cells)

    @F.pandas_udf("cell int, gap double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.nearest(v) for v in vectors], columns=["cell", "gap"])

    placed = cut_lineage(rows.withColumn("_place", place("v")).select(*rows.columns, "_place.*"))
    sizes = cut_lineage(placed.groupBy("dim", "cell").agg(F.count(F.lit(1)).alias("rows"), F.max("gap").alias("radius")))
    for r in sizes.collect():
        n = len(cells.centres.get(r["dim"], [0]))
        cells.radius.setdefault(r["dim"], np.full(n, -np.inf))[r["cell"]] = r["radius"]
        cells.rows.setdefault(r["dim"], np.zeros(n, int))[r["cell"]] = r["rows"]
    return placed, cells, sizes.select("dim", "cell", F.ceil(F.col("rows") / DATA_BLOCK).alias("blocks"))


def _search(data: DataFrame, asked: DataFrame, sizes: DataFrame, k: int, everywhere: bool) -> DataFrame:
    """query_id, vec_id, score of the k best vectors for each query in each cell that it asks (dim, cell, vec_id, v, floor).

    Large cells are cut into blocks, of which a query visits all or any one.  A
    block is copied only for every ``QUERY_BLOCK`` queries that ask its cell.
    """
    draw = F.xxhash64("vec_id")
    groups = asked.groupBy("dim", "cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("groups"))
    plan = F.broadcast(cut_lineage(sizes.join(groups, ["dim", "cell"])))  # one row a cell
    block = F.pmod(draw, F.col("blocks"))
    held = data.join(plan, ["dim", "cell"]).select("dim", "cell", "vec_id", "v", F.lit(None).cast("long").alias("floor"), F.lit(False).alias("query"),
                                                   block.alias("block"), F.explode(F.expr("sequence(0L, groups - 1)")).alias("group"))
    visited = F.explode(F.expr("sequence(0L, blocks - 1)") if everywhere else F.array(block))
    queries = asked.join(plan, ["dim", "cell"]).select("dim", "cell", "vec_id", "v", "floor", F.lit(True).alias("query"), visited.alias("block"),
                                                       F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("groups")).alias("group"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        asking, there = pdf[pdf["query"]], pdf[~pdf["query"]]
        found = dual_tree_search(asking["vec_id"].to_numpy(), np.stack(asking["v"]), there["vec_id"].to_numpy(), np.stack(there["v"]), k,
                                 asking["floor"].to_numpy(np.int64)) if len(asking) and len(there) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    return held.unionByName(queries).groupBy("dim", "cell", "block", "group").applyInPandas(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id, score: the k best other rows of ``vectors`` (vec_id, embedding) for each query row.

    ``is_query`` is a condition on vec_id.  Components become
    floor(scale * x), scores are their integer inner products, and ties go to
    the smaller vec_id.  Vectors that are null, empty, or hold null or
    non-finite components take no part, nor do rows without vec_id; repeated
    rows count once; vectors of different lengths are not compared.  Inner
    products must fit a long.

    Queries and data meet block by block, and the blocks' winners are ranked
    again, so the work of a task is bounded whatever the table's size.  Where
    vectors form clusters, a query visits few cells.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long"), whole.alias("v"), is_query.alias("is_query"))
            .groupBy("vec_id").agg(F.min("v").alias("v"), F.first("is_query").alias("is_query"))
            .withColumn("dim", F.size("v")))
    rows, cells, sizes = _cells(cut_lineage(rows))
    shared, lowest = rows.sparkSession.sparkContext.broadcast(cells), F.lit(np.iinfo(np.int64).min)

    @F.pandas_udf("array<int>")
    def to_visit(vectors: pd.Series, floors: pd.Series) -> pd.Series:
        """The cells that can reach the floor; without one, the most promising."""
        def reaching(v: np.ndarray, floor: float) -> list[int]:
            bounds = shared.value.bounds(v)
            return np.flatnonzero((bounds >= floor) & (bounds > -np.inf)).tolist()

        return pd.Series([[shared.value.promising(v, k)] if pd.isna(f) else reaching(v, f) for v, f in zip(vectors, floors)])

    def asking(queries: DataFrame) -> DataFrame:
        return queries.select("dim", "vec_id", "v", F.coalesce("floor", lowest).alias("floor"), F.explode(to_visit("v", "floor")).alias("cell"))

    queries = rows.filter("is_query").select("dim", "vec_id", "v")
    first = _search(rows, asking(queries.withColumn("floor", F.lit(None).cast("long"))), sizes, k, everywhere=False)
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    told = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", lowest))
    found = _search(rows, cut_lineage(asking(told)), sizes, k, everywhere=True)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
