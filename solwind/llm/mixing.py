"""Mix sources to target weights by a min-cost flow.

Documents are summed by membership pattern, the set of sources they belong
to.  A flow network routes each pattern's words to the quotas of its sources;
a further copy of a document costs more than the one before, so texts repeat
only where quotas cannot be filled otherwise.  Each pattern's share is then
drawn in a seeded order of its documents.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Parts that the seeded order is summed in, so that no task orders a whole source.
PARTS = 4096
#: Documents with more than this share of their pattern's words, at most 400 a
#: pattern, are drawn one by one, as each could miss the quota by much.
LARGE = 1 / 400


def weighted_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no target exceeds ``most`` times its source's size.

    What a full source can't take is shared again among the others.
    """
    targets, free, left = {}, set(sizes), float(total)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in free}
        targets |= {s: most * float(sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def min_cost_flow(arcs: list[tuple], start, end) -> list[int]:
    """The largest flow from start to end at the least cost; arcs are (from, to, capacity, cost)."""
    ends, room, cost, out = [], [], [], {start: [], end: []}
    for a, b, capacity, price in arcs:
        for tail, head, free, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(tail, []).append(len(ends))
            ends.append((tail, head))
            room.append(free)
            cost.append(c)
    while True:
        best, via, queue = {start: 0}, {}, deque([start])
        while queue:  # cheapest path through arcs with room
            node = queue.popleft()
            for arc in out[node]:
                head = ends[arc][1]
                if room[arc] > 0 and best[node] + cost[arc] < best.get(head, float("inf")):
                    best[head], via[head] = best[node] + cost[arc], arc
                    queue.append(head)
        if end not in best:
            return [room[2 * i + 1] for i in range(len(arcs))]
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = ends[via[node]][0]
        push = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= push
            room[arc ^ 1] += push


def nearest_sum(sizes: list[int], wanted: float, units: int = 5000) -> list[int]:
    """Places of ``sizes`` whose sum is nearest to ``wanted``, early ones if they can do it.

    Sums are exact up to ``units`` in all, else to about one part in ``units``.
    """
    unit = max(1, sum(sizes) / units)
    steps = [round(size / unit) for size in sizes]
    reached = [1]  # bit n: some of the first sizes add up to n units
    for step in steps:
        reached.append(reached[-1] | reached[-1] << step)
    goal = min((n for n in range(reached[-1].bit_length()) if reached[-1] >> n & 1), key=lambda n: abs(n - wanted / unit))
    places = []
    for i in reversed(range(len(sizes))):
        if not reached[i] >> goal & 1:
            places.append(i)
            goal -= steps[i]
    return places


def _draw_large(large: DataFrame) -> DataFrame:
    """The large documents (row, size) that get one copy more: together their proportional share of what is wanted."""

    def draw(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["draw", "size", "row"])
        wanted = docs["wanted"].iloc[0] / docs["pattern_size"].iloc[0] * docs["size"].sum()
        return docs.iloc[nearest_sum(docs["size"].tolist(), wanted)][["pattern", "row", "size"]]

    columns = large.select("pattern", "row", "size", "draw", "wanted", "pattern_size")
    return columns.groupBy("pattern").applyInPandas(draw, "pattern array<string>, row long, size long")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, copies: int = 2, seed: int = 13) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, size, source, source_size, target, taken, copies.

    ``source`` is one name, or an array of names for a document that belongs
    to several sources.  Sources in code point order, null last, take the
    ``weights`` in turn and share ``share`` times all words; no target exceeds
    ``copies`` times its source's size.  ``taken`` is the number of words that
    the mix takes from the document, in ``copies`` whole copies.
    For several sources source_size and target are sums over them.  A null or
    empty text has size 0 and nothing is taken.  The same rows give the same
    mix; an empty table gives an empty one.
    """
    several = dict(docs.dtypes)["source"].startswith("array")
    member = F.array_sort(F.array_distinct("source")) if several else F.array("source")
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.coalesce(member, F.array(F.lit(None).cast("string"))).alias("pattern"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.monotonically_increasing_id().alias("row")))
    patterns = [(tuple(r["pattern"]), r["size"]) for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()]

    sizes: dict = {}
    for pattern, size in patterns:
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = weighted_targets(sizes, weight, share * sum(n for _, n in patterns), copies)
    arcs = [("start", ("pattern", p), size, copy) for p, size in patterns for copy in range(copies)]
    routed = len(arcs)
    arcs += [(("pattern", p), ("source", s), copies * size, 0) for p, size in patterns for s in p]
    arcs += [(("source", s), "end", round(targets[s]), 0) for s in order]
    flow = min_cost_flow(arcs, "start", "end")[:routed]
    quota = [(list(p), sum(flow[i * copies : (i + 1) * copies]), size, sum(sizes[s] for s in p), float(sum(targets[s] for s in p)))
             for i, (p, size) in enumerate(patterns)]
    quotas = docs.sparkSession.createDataFrame(
        quota, "pattern array<string>, quota long, pattern_size long, source_size long, target double")

    # Everyone gets the whole rounds; one copy more goes to as many documents as the rest of the quota wants.
    rounds = F.floor(F.col("quota") / F.greatest("pattern_size", F.lit(1)))
    dealt = sized.join(F.broadcast(quotas), "pattern").withColumn("rounds", rounds).withColumn(
        "wanted", F.col("quota") - rounds * F.col("pattern_size")).withColumn("large", F.col("size") > LARGE * F.col("pattern_size"))
    large = cut_lineage(_draw_large(dealt.filter("large")))
    drawn = large.select("row", F.lit(1).alias("drawn"))
    large_taken = large.groupBy("pattern").agg(F.sum("size").alias("large_taken"))
    # Where each small document stands in its pattern's seeded order, in words.
    small = dealt.filter("not large").withColumn("part", F.pmod("draw", F.lit(PARTS)))
    parts = small.groupBy("pattern", "part").agg(F.sum("size").alias("part_size"))
    starts = parts.withColumn("start", F.sum("part_size").over(Window.partitionBy("pattern").orderBy("part")) - F.col("part_size"))
    inside = Window.partitionBy("pattern", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.col("until") - F.col("size") / 2
    placed = (small.withColumn("until", F.sum("size").over(inside)).join(starts, ["pattern", "part"])
              .join(large_taken, "pattern", "left")
              .withColumn("more", middle < F.col("wanted") - F.coalesce("large_taken", F.lit(0))))
    columns = [*dealt.columns, "more"]
    placed = placed.select(columns).unionByName(
        dealt.filter("large").join(drawn, "row", "left").withColumn("more", F.col("drawn").isNotNull()).select(columns))
    taken = F.when(F.col("size") > 0, F.col("rounds") + F.col("more").cast("long")).otherwise(0)
    return placed.select("doc_id", "size", "source", "source_size", "target", (F.col("size") * taken).alias("taken"), taken.alias("copies"))
