"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Everything is a column expression, so a scan is one pass over the texts without
a shuffle.  Positions count code points from 0, ends exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A known form: matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = [
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Form("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Form("hex", r"[0-9a-f]{16,}", 0, 16),
]

#: Strings that may be a key: unbroken runs of the characters that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_=.-]{20,}"
WINDOW = 20
#: The class of a candidate is the first that holds all its characters; a window counts from so many bits a character on.
#: Random keys reach about 3.4 and 4.1 bits in 20 characters, joined words and numbers stay near 3.5.
CLASSES = [(r"[0-9A-Fa-f]+", 3.0), (r"[A-Za-z0-9+/_=.-]+", 3.8)]
#: Candidates that are no secrets whatever their entropy.
ALLOWED = [
    r"[0-9a-f]+",  # found above
    r"[^0-9]+|[^A-Za-z]+",  # a key mixes letters and digits
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # a UUID
    r"[+/_=.-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([+/_=.-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*+[+/_=.-]*",  # words and numbers in a row
    r"(?i).*(example|sample|dummy|placeholder|changeme|your_|x{6}|0{8}|12345678|abcdefgh).*",  # a stand-in
]


def _given(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _running(values: Column, start: Column) -> Column:
    empty = F.expr("cast(array() as array<int>)")
    return F.aggregate(values, F.struct(start.alias("at"), empty.alias("sums")), lambda s, x: F.struct(
        (s["at"] + x).alias("at"), F.concat(s["sums"], F.array(s["at"] + x)).alias("sums")), lambda s: s["sums"])


def _running_totals(lengths: Column, block: int = 200) -> Column:
    """The sum of the non-empty ``lengths`` up to and including each element.

    Sums run inside blocks first: an array is copied whenever an element is
    added to it, and a long text can have a million matches.
    """

    def from_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda s, x: s + x))
        starts = F.concat(F.array(F.lit(0)), _running(totals, F.lit(0)))
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("values"), F.slice(starts, F.lit(1), F.size(blocks)).alias("start")),
                                     lambda z: _running(z["values"], z["start"])))

    return _given(lengths, lambda all_lengths: _given(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_lengths) - 1) / block).cast("int")),
        lambda b: F.slice(all_lengths, b * block + 1, block)), from_blocks))


def _places(text: Column, pattern: str, found: Column) -> Column:
    """Where each of the matches ``found`` stands, as structs (start, match).

    Splitting at the same pattern gives what lies between the matches, and
    lengths add up to places.
    """
    between = F.split(text, pattern, -1)
    steps = F.transform(F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("match")),
                        lambda z: F.char_length(z["gap"]) + F.char_length(z["match"]))
    placed = F.transform(F.arrays_zip(_running_totals(steps).alias("end"), found.alias("match")),
                         lambda z: F.struct((z["end"] - F.char_length(z["match"])).alias("start"), z["match"].alias("match")))
    return F.when(F.size(found) > 0, placed).otherwise(F.expr("cast(array() as array<struct<start: int, match: string>>)"))


def _known_spans(form: Form, rank: int, found: Column) -> Column:
    places = _places(F.col("text"), form.pattern, found)
    if form.group:
        places = F.filter(places, lambda m: F.length(F.regexp_extract(m["match"], form.pattern, form.group)) >= form.least)
    return F.transform(places, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(form.kind).alias("kind"),
        (m["start"] + F.char_length(m["match"])).alias("end")))


def _least_bits(candidate: Column) -> Column:
    """The entropy from which a window of ``candidate`` counts; null for a candidate that is allowed."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= candidate.rlike(f"^(?:{pattern})$")
    bits = F.when(allowed, None)
    for pattern, least in CLASSES:
        bits = bits.when(candidate.rlike(f"^(?:{pattern})$"), F.lit(least))
    return bits


def _term(n: Column) -> Column:
    return n * F.log2(F.greatest(n, F.lit(1)))


def _dense_spans(candidate: Column, least_bits: Column) -> Column:
    """The parts of ``candidate`` covered by windows of at least ``least_bits`` per character, as structs (start, end).

    The window slides by one character at a time.  With n(c) the count of
    character c in it, its entropy is log2(w) - sum(n(c) * log2(n(c))) / w, so
    a step changes two counts, of the character that leaves and of the one
    that enters, and two terms of the sum.
    """
    spans = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    # Before the first characters the window holds blanks, which no candidate has; they are counted like the rest.
    start = F.struct(F.lit(" " * WINDOW).alias("window"), F.lit(WINDOW * math.log2(WINDOW)).alias("sum"), F.lit(0).alias("at"),
                     F.lit(0).alias("from"), F.lit(0).alias("to"), spans.alias("spans"))

    def slide(s: Column, new: Column) -> Column:
        rest = F.substring(s["window"], 2, WINDOW - 1)
        left = WINDOW - 1 - F.length(F.replace(rest, F.substring(s["window"], 1, 1), F.lit("")))
        held = WINDOW - 1 - F.length(F.replace(rest, new, F.lit("")))
        return F.struct(F.concat(rest, new).alias("window"),
                        (s["sum"] - _term(left + 1) + _term(left) + _term(held + 1) - _term(held)).alias("sum"),
                        (s["at"] + 1).alias("at"), s["from"].alias("from"), s["to"].alias("to"), s["spans"].alias("spans"))

    def mark(s: Column) -> Column:
        dense = (s["at"] >= WINDOW) & (math.log2(WINDOW) - s["sum"] / WINDOW >= least_bits)
        apart = dense & ((s["at"] - WINDOW > s["to"]) | (s["to"] == 0))
        return F.struct(s["window"].alias("window"), s["sum"].alias("sum"), s["at"].alias("at"),
                        F.when(apart, s["at"] - WINDOW).otherwise(s["from"]).alias("from"),
                        F.when(dense, s["at"]).otherwise(s["to"]).alias("to"),
                        F.when(apart, closed(s)).otherwise(s["spans"]).alias("spans"))

    def closed(s: Column) -> Column:
        last = F.array(F.struct(s["from"].alias("start"), s["to"].alias("end")))
        return F.when(s["to"] > 0, F.concat(s["spans"], last)).otherwise(s["spans"])

    return F.aggregate(F.split(candidate, ""), start, lambda s, c: F.when(c == "", s).otherwise(
        _given(slide(s, c), mark)), closed)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: structs (start, rank, kind, end), in this order, of all spans found in the whole text.

    Known forms have the ranks of ``FORMS``; spans of kind ``entropy`` come
    last.  Spans of different kinds may overlap.  A null or empty text has no
    secrets, a repeated row is scanned like any other, an empty table gives an
    empty result, and a column named ``secrets`` is replaced.
    """
    span = "array<struct<start: int, rank: int, kind: string, end: int>>"
    state = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for i, form in enumerate([*FORMS, Form("entropy", CANDIDATE, 0, WINDOW)]):
        # A column each, so that a pattern runs over a text once.
        state = state.withColumn(f"found{i}", F.regexp_extract_all("text", F.lit(form.pattern), F.lit(0)))
    parts = [_known_spans(form, i, F.col(f"found{i}")) for i, form in enumerate(FORMS)]
    rank = len(FORMS)
    suspects = F.filter(
        F.transform(_places(F.col("text"), CANDIDATE, F.col(f"found{rank}")),
                    lambda m: F.struct(m["start"].alias("start"), m["match"].alias("match"), _least_bits(m["match"]).alias("bits"))),
        lambda m: m["bits"].isNotNull())
    dense = F.flatten(F.transform(suspects, lambda m: F.transform(
        _dense_spans(m["match"], m["bits"]), lambda d: F.struct(
            (m["start"] + d["start"]).alias("start"), F.lit(rank).alias("rank"), F.lit("entropy").alias("kind"),
            (m["start"] + d["end"]).alias("end")))))
    parts.append(F.when(F.size(f"found{rank}") > 0, dense).otherwise(F.expr(f"cast(array() as {span})")))
    kept = [c for c in docs.columns if c != "secrets"]
    return state.select(*[F.col("row")[c].alias(c) for c in kept], F.array_sort(F.concat(*parts)).alias("secrets"))


def written_spans(secrets: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
