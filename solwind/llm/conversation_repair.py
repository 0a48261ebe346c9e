"""Repair of conversations so that their roles alternate: the cheapest edits, by weighted parsing.

A conversation is well formed when it is empty, or an optional system turn
followed by pairs of a user's and an assistant's turn.  A turn can be kept (K),
given another role (R) or deleted (D), and a turn can be inserted (I).  The
repair is a parse with a grammar in Chomsky normal form.  Its nonterminal
``pq`` stands for any turns that lead from place p to place q, where a place is
the role of the last turn so far: ``pq -> pr rq``, and ``pq -> turn`` for each
edit of one turn.  The chart cell of a span holds, for each nonterminal, the
least (cost, audit), audit being the edits' letters.

Cells fill bottom-up by span length.  As every place r may stand between two
halves, each cut of a span gives the same cell and one cut is enough; so spans
of a long conversation are parsed in parallel, and joined last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.session import cut_lineage

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Which role may follow which; "0" is the start.
FOLLOWS = {("0", "s"), ("0", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ENDS = "0a"
#: Faults of a turn in the order in which they are looked for, after none.
FAULTS = ["", "blank", "duplicate", "truncated"]
#: A turn's letter: its role's initial (o for any other) in the column of its fault.
LETTERS = ["suao", "SUAO", "1234", "5678"]
SPAN_BITS = 12

Cell = dict[tuple[str, str], tuple]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two spans in a row: rule ``pq -> pr rq`` for all places.

    Costs and audits are compared as whole values, which is safe: two audits of
    one span can't cost the same if one is the start of the other.
    """
    best: Cell = {}
    for (p, r), a in left.items():
        for (r2, q), b in right.items():
            if r == r2:
                both = tuple(x + y for x, y in zip(a, b))
                if (p, q) not in best or both < best[p, q]:
                    best[p, q] = both
    return best


def _insertions() -> Cell:
    """The cell of an empty span: any insertions, until more change nothing."""
    cell: Cell = {(p, p): (0, "") for p in "0sua"}
    step = cell | {(p, q): (INSERT, "I") for p, q in FOLLOWS if q != "s"}
    while (longer := join_cells(cell, step)) != cell:
        cell = longer
    return cell


@lru_cache(maxsize=None)
def _turn_cell(letter: str) -> Cell:
    fault = next(i for i, letters in enumerate(LETTERS) if letter in letters)
    role = "suao"[LETTERS[fault].index(letter)]
    cell: Cell = {(p, p): (DELETE, "D") for p in "0sua"}
    if FAULTS[fault] in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        for p, q in FOLLOWS:
            edits = [(KEEP + extra, "K")] if q == role else []
            edits += [(REROLE + extra, "R")] if q != "s" else []
            if edits:
                cell[p, q] = min(edits)
    around = _insertions()
    return join_cells(join_cells(around, cell), around)


@lru_cache(maxsize=1 << 12)
def _short_cell(letters: str) -> Cell:
    return span_cell(letters, 0)


def span_cell(letters: str, cached: int = 16) -> Cell:
    """The chart cell of the turns ``letters``; spans of up to ``cached`` turns that look alike share one."""
    if len(letters) < 2:
        return _turn_cell(letters) if letters else _insertions()
    if len(letters) <= cached:
        return _short_cell(letters)
    half = len(letters) // 2
    return join_cells(span_cell(letters[:half]), span_cell(letters[half:]))


def _role(letter: str) -> str:
    return next("suao"[column.index(letter)] for column in LETTERS if letter in column)


def illegal_neighbours(letters: str) -> int:
    roles = [_role(letter) for letter in letters]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def final_turns(start: str, letters: str, audit: str, first: int) -> list[dict]:
    """The turns that ``audit`` leaves of a span entered at place ``start``.

    Each has its row number (null if inserted), its step in the audit, and its
    role if that is new.
    """
    turns, place, row = [], start, 0
    for step, edit in enumerate(audit):
        if edit == "K":
            place = _role(letters[row])
        elif edit != "D":
            place = "a" if place == "u" else "u"
        if edit != "D":
            turns.append({"row": None if edit == "I" else first + row, "step": step, "edit": edit,
                          "new_role": None if edit == "K" else ROLES[place]})
        row += edit != "I"
    return turns


SPAN = pa.struct([("first", pa.int64()), ("letters", pa.string()), ("start", pa.string()), ("audit", pa.string())])
CELL = pa.list_(pa.struct([("from", pa.string()), ("to", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
TURNS = pa.list_(pa.struct([("row", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())]))


def _parse_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [[{"from": p, "to": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in span_cell(letters).items()]
                 for letters in batch.column("letters").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, CELL)], [*batch.schema.names, "cell"])


def best_parse(spans: list[dict]) -> tuple[int, str, int, list[dict]]:
    """A conversation's least cost and audit, its illegal neighbours, and each span's start and part of the audit."""
    # An audit carries where its spans begin, so that it can be cut between them again.
    level = [{(c["from"], c["to"]): (c["cost"], c["audit"], ((c["from"], len(c["audit"])),)) for c in span["cell"]} for span in spans]
    while len(level) > 1:
        level = [join_cells(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    cost, audit, cuts = min(level[0]["0", q] for q in ENDS if ("0", q) in level[0])
    parts, at = [], 0
    for span, (start, length) in zip(spans, cuts):
        parts.append({"first": span["first"], "letters": span["letters"], "start": start, "audit": audit[at : at + length]})
        at += length
    borders = [a["letters"][-1] + b["letters"][0] for a, b in zip(spans, spans[1:])]
    return cost, audit, sum(map(illegal_neighbours, [span["letters"] for span in spans] + borders)), parts


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best_parse(spans) for spans in batch.column("spans").to_pylist()]
        types = {"cost": pa.int64(), "audit": pa.string(), "illegal": pa.int64(), "parts": pa.list_(SPAN)}
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(types.values())]
        yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", *FAULTS[1:]]).columns, *columns], ["conv_id", *FAULTS[1:], *types])


def _apply_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [final_turns(p["start"], p["letters"], p["audit"], p["first"]) for p in batch.column("part").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, TURNS)], [*batch.schema.names, "turns"])


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with their fault, numbered (``row``) so that each conversation's turns follow each other by turn.

    Rows of one turn number stand in the order of role and text.  Numbers come
    from range partitions, so a conversation may span many tasks.
    """
    space = r"\x20\x09-\x0D"
    text = F.coalesce("text", F.lit(" "))
    rows = cut_lineage(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.monotonically_increasing_id().alias("copy"),
        F.sha2(F.to_json(F.struct(F.col("conv_id").alias("c"), F.coalesce("role", F.lit(" ")).alias("r"), text.alias("t"))), 256).alias("same")))
    rank = F.struct("turn", "copy")
    firsts = rows.groupBy("same").agg(F.min(rank).alias("seen"))
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), "blank").when(rank != F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{space}]*\\z"), "truncated").otherwise(""))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    return cut_lineage(rows.join(firsts, "same").select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))
                       .repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
                       .withColumn("row", F.monotonically_increasing_id()))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    The first table has one row per conversation: conv_id; gaps (turn numbers
    missing between the first and last); the number of turns whose first fault
    is blank, duplicate or truncated; illegal (neighbours whose roles may not
    follow each other); cost; and audit, the edits' letters.  Of equally cheap
    audits the first in ASCII order counts.  The second has the repaired turns:
    conv_id, position (a sortable struct), edit, role and text.

    A null role or text counts as one space; turns without a number come
    first, and null conv_ids form one conversation.  Repeated rows are
    duplicates.  Blank and duplicate turns are always deleted; one without a
    final ``.``, ``!`` or ``?`` costs a little to keep.  An empty table gives
    empty results, and other columns are left out.
    """
    rows = _ordered_turns(turns)
    column = F.element_at(F.create_map(*[F.lit(x) for pair in zip(FAULTS, LETTERS) for x in pair]), F.col("fault"))
    letter = F.substring(column, F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.instr(F.lit("sua"), F.substring("role", 1, 1)))
                         .otherwise(4), F.lit(1))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS[1:]]
    spans = (rows.groupBy("conv_id", F.shiftright("row", SPAN_BITS).alias("span"))
             .agg(F.min("row").alias("first"), F.array_sort(F.collect_list(F.struct("row", letter.alias("letter")))).alias("turns"), *counts)
             .select("conv_id", "first", F.array_join("turns.letter", "").alias("letters"), *FAULTS[1:]))
    cells = spans.mapInArrow(_parse_spans, _schema(spans, "cell array<struct<from: string, to: string, cost: long, audit: string>>"))
    whole = cells.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "letters", "cell"))).alias("spans"),
                                         *[F.sum(fault).alias(fault) for fault in FAULTS[1:]])
    parsed = cut_lineage(whole.mapInArrow(_join_spans, _schema(
        whole.drop("spans"), "cost long, audit string, illegal long, "
                             "parts array<struct<first: long, letters: string, start: string, audit: string>>")))
    numbers = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    summary = (parsed.join(numbers.withColumnRenamed("conv_id", "numbered"), F.col("conv_id").eqNullSafe(F.col("numbered")))
               .select("conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit"))

    parts = parsed.select("conv_id", F.explode("parts").alias("part"))
    final = (parts.mapInArrow(_apply_audits, _schema(parts, "turns array<struct<row: long, step: long, edit: string, new_role: string>>"))
             .select("conv_id", "part.first", F.explode("turns").alias("t"))
             .select("conv_id", F.struct("first", "t.step").alias("position"), "t.row", "t.edit", "t.new_role"))
    repaired = final.join(rows.select("row", "role", "text"), "row", "left").select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return summary, repaired


def _schema(df: DataFrame, more: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + [more])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The sha256 of each conversation's ``role:text`` lines in order: columns conv_id and sha256.

    Conversations are read as a stream of sorted rows, so none has to fit in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, done = batch.column("conv_id"), []
            for i, line in enumerate(batch.column("line").to_pylist()):
                if state is None or ids[i] != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = ids[i], hashlib.sha256()
                else:
                    line = "\n" + line
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0].as_py() for d in done], ids.type), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current.as_py()], current.type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    lines = (repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line"))
    return lines.mapInArrow(digest, _schema(lines.drop("line"), "sha256 string"))
