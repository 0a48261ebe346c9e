"""Collocations: phrases whose words stand together more often than their parts suggest.

All phrases of two and three words are counted exactly, in counting quotient
filters.  A word's id has 42 bits, so a phrase packs into 126.  An invertible
permutation spreads these keys evenly; the leading bits, the quotient, are told
by an entry's place in the filter, and only the remainder is stored, in full.
Nothing is lost: entries turn back into word ids.  Each task fills a filter of
its own, cuts it by leading bits, and each part is merged with the same part of
the other tasks' filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solwind.llm.text_arrays import flat_bytes, mix, slices, small_batches
from solwind.session import cut_lineage

ID_BITS = 42
#: Ids up to here come from a hash; words whose hashes collide get numbers above.
HASHED = 1 << (ID_BITS - 1)
HALF_BITS = 63
HALF = np.uint64((1 << HALF_BITS) - 1)
#: Entries that a task holds before it hands its filter on, and tokens that one part of the merged filter stands for.
FILTER_ENTRIES, PART_TOKENS = 1 << 18, 1 << 19

SPACE, BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = SPACE
_KINDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of all texts in order, the row of each, and whether it stands in one piece with the next word."""
    data, offsets = flat_bytes(column)
    data = _LOWER[data]
    kinds = _KINDS[data]
    letter = kinds == 0
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = letter[edges]
    starts = np.flatnonzero(first)
    ends = np.append(np.cumsum(letter)[starts] - 1, np.count_nonzero(letter)) if len(starts) else np.zeros(1, np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[letter])])
    rows = np.searchsorted(offsets, starts, "right") - 1
    breaks = np.cumsum(kinds == BREAK)[starts] if len(starts) else starts
    joined = (np.diff(breaks, append=-1) == 0) & (np.diff(rows, append=-1) == 0)
    return words.dictionary_encode(), rows, joined


def hashed_ids(words: np.ndarray, langs: np.ndarray, hashed: int) -> np.ndarray:
    """Ids from 1 to ``hashed`` - 1 of words given by hash, each in a language given by hash."""
    return mix(words ^ mix(langs)) % np.uint64(hashed - 1) + np.uint64(1)


def _hashes(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(values.to_pylist(), dtype=object), categorize=False).astype(np.uint64)


def permute(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread 126-bit keys (two halves of 63 bits) evenly; :func:`restore` undoes it."""
    high = high ^ (mix(low) & HALF)
    low = low ^ (mix(high) & HALF)
    return high ^ (mix(low + np.uint64(1)) & HALF), low


def restore(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    high = high ^ (mix(low + np.uint64(1)) & HALF)
    low = low ^ (mix(high) & HALF)
    return high ^ (mix(low) & HALF), low


def pack_ids(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three ids of 42 bits as two halves of 63."""
    return (a << np.uint64(21)) | (b >> np.uint64(21)), ((b & np.uint64((1 << 21) - 1)) << np.uint64(42)) | c


def unpack_ids(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    part = np.uint64((1 << 21) - 1)
    return high >> np.uint64(21), ((high & part) << np.uint64(21)) | (low >> np.uint64(42)), low & np.uint64((1 << 42) - 1)


def merge(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order, those of equal keys added up.

    A stable sort by the upper half merges filters that are in order already;
    the lower half decides only where upper halves of different keys are equal.
    """
    order = np.argsort(high, kind="stable")
    high, low, counts = high[order], low[order], counts[order]
    same = high[1:] == high[:-1]
    if (low[1:][same] != low[:-1][same]).any():
        order = np.lexsort((low, high))
        high, low, counts = high[order], low[order], counts[order]
        same = high[1:] == high[:-1]
    same &= low[1:] == low[:-1]
    if not same.any():
        return high, low, counts
    at = np.flatnonzero(np.concatenate([[True], ~same]))
    return high[at], low[at], np.add.reduceat(counts, at)


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, part_bits: int) -> dict[str, object]:
    """A part of a filter, all its sorted entries having the same ``part_bits`` leading bits.

    The quotient is the next bits, about as many as there are entries have; it
    is stored as the number of entries of each.  The remainder keeps all other
    bits, in as many bytes as they need.
    """
    bits = min(16, max(0, len(high).bit_length() - 1))
    rest = HALF_BITS - part_bits - bits
    quotients = (high >> np.uint64(rest)) & np.uint64((1 << bits) - 1)
    runs = np.bincount(quotients.astype(np.int64), minlength=1 << bits).astype(np.uint32)
    remainder = np.stack([high & np.uint64((1 << rest) - 1), low], 1).astype(">u8").view(np.uint8).reshape(len(high), 16)
    small = runs.max() < 256
    return {"runs": runs.astype(np.uint8 if small else np.uint32).tobytes(), "bits": bits, "remainders": remainder[:, 8 - (rest + 7) // 8 :].tobytes(),
            "counts": counts.astype(np.uint32 if counts.max() < 1 << 32 else np.uint64).tobytes(), "entries": len(high)}


def read_filter(part: int, part_bits: int, stored: dict[str, object]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries that :func:`write_filter` stored."""
    n, bits = stored["entries"], stored["bits"]
    rest = HALF_BITS - part_bits - bits
    runs = np.frombuffer(stored["runs"], np.uint8 if len(stored["runs"]) == 1 << bits else np.uint32)
    remainder = np.zeros((n, 16), np.uint8)
    remainder[:, 8 - (rest + 7) // 8 :] = np.frombuffer(stored["remainders"], np.uint8).reshape(n, -1)
    halves = remainder.view(">u8").astype(np.uint64)
    quotients = np.repeat(np.arange(1 << bits, dtype=np.uint64), runs)
    lead = np.uint64(part << bits) if part_bits else np.uint64(0)
    counts = np.frombuffer(stored["counts"], np.uint32 if len(stored["counts"]) == 4 * n else np.uint64)
    return ((lead | quotients) << np.uint64(rest)) | halves[:, 0], halves[:, 1], counts.astype(np.uint64)


FILTER = pa.schema([("part", pa.int64()), ("runs", pa.binary()), ("bits", pa.int32()), ("remainders", pa.binary()), ("counts", pa.binary()),
                    ("entries", pa.int64())])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def word_counts(docs: DataFrame, hashed: int = HASHED) -> DataFrame:
    """Every word of every language: lang, word, id and n, its number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 19):
            words, rows, _ = split_words(batch.column("text"))
            langs = batch.column("lang").dictionary_encode()
            pairs, counts = np.unique(words.indices.to_numpy().astype(np.int64) * len(langs.dictionary)
                                      + langs.indices.to_numpy()[rows], return_counts=True)
            word, lang = np.divmod(pairs, max(1, len(langs.dictionary)))
            ids = hashed_ids(_hashes(words.dictionary)[word], _hashes(langs.dictionary)[lang], hashed)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang)), words.dictionary.take(pa.array(word)).cast(pa.large_string()).cast(pa.string()),
                 pa.array(ids.astype(np.int64)), pa.array(counts)], ["lang", "word", "id", "n"])

    rows = _texts(docs).mapInArrow(count, "lang string, word string, id long, n long")
    counted = cut_lineage(rows.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))
    # Of v words, about v * v / 2 ** 42 share an id: a thousand of a hundred million.  Each of them gets a number of its own.
    shared = cut_lineage(counted.join(counted.groupBy("id").count().filter("count > 1").select("id"), "id").select("lang", "word", "id"))
    own = {(r["lang"], r["word"]): HASHED + i for i, r in enumerate(shared.orderBy("lang", "word").collect())}
    if not own:
        return counted
    new = docs.sparkSession.createDataFrame([(*key, value) for key, value in own.items()], "lang string, word string, own long")
    return counted.join(F.broadcast(new), ["lang", "word"], "left").select("lang", "word", F.coalesce("own", "id").alias("id"), "n")


def phrase_counts(docs: DataFrame, words: DataFrame, least: int, hashed: int = HASHED) -> DataFrame:
    """Phrases of two or three words that occur ``least`` times or more: a, b, c (word ids; c is 0 for two words) and n."""
    tokens = words.agg(F.sum("n")).first()[0] or 0
    part_bits = max(6, (tokens // PART_TOKENS).bit_length())
    own = {(r["lang"], r["word"].encode()): r["id"] for r in words.filter(F.col("id") >= HASHED).select("lang", "word", "id").collect()}

    def parts(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = (high >> np.uint64(HALF_BITS - part_bits)).astype(np.int64)
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        rows = [{"part": int(part[i])} | write_filter(high[i:j], low[i:j], counts[i:j], part_bits) for i, j in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_pylist(rows, FILTER)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: list[tuple] = []
        for batch in slices(batches, max_bytes=1 << 19):
            words, rows, joined = split_words(batch.column("text"))
            if len(rows) < 2:
                continue
            langs = batch.column("lang").dictionary_encode()
            lang, word = langs.indices.to_numpy()[rows], words.indices.to_numpy()
            ids = hashed_ids(_hashes(words.dictionary)[word], _hashes(langs.dictionary)[lang], hashed)
            if own:
                for place, name in enumerate(words.dictionary.to_pylist()):
                    for number, code in enumerate(langs.dictionary.to_pylist()):
                        if (code, name) in own:
                            ids[(word == place) & (lang == number)] = own[code, name]
            two = joined[:-1]
            three = two[:-1] & two[1:]
            a, b = np.concatenate([ids[:-1][two], ids[:-2][three]]), np.concatenate([ids[1:][two], ids[1:-1][three]])
            c = np.concatenate([np.zeros(np.count_nonzero(two), np.uint64), ids[2:][three]])
            entries.append(merge(*permute(*pack_ids(a, b, c)), np.ones(len(a), np.uint64)))
            if sum(len(e[0]) for e in entries) >= FILTER_ENTRIES:
                entries = [merge(*map(np.concatenate, zip(*entries)))]
                if len(entries[0][0]) >= FILTER_ENTRIES // 2:
                    yield from parts(*entries[0])
                    entries = []
        if entries:
            yield from parts(*merge(*map(np.concatenate, zip(*entries))))

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        high, low, counts = merge(*map(np.concatenate, zip(*[read_filter(part, part_bits, row) for row in table.to_pylist()])))
        often = counts >= least
        ids = unpack_ids(*restore(high[often], low[often]))
        return pa.table([pa.array(x.astype(np.int64)) for x in (*ids, counts[often])], ["a", "b", "c", "n"])

    filters = _texts(docs).mapInArrow(fill, "part long, runs binary, bits int, remainders binary, counts binary, entries long")
    return filters.groupBy("part").applyInArrow(combine, "a long, b long, c long, n long")


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * both * both / (left * right)), exact for counts of up to 14 digits."""
    both, left, right = (c.cast("decimal(14,0)") for c in (both, left, right))
    return F.call_function("div", both * both * F.lit(1000000).cast("decimal(7,0)"), left * right)


def mine_phrases(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000, hashed: int = HASHED) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (lang, text).

    A phrase of two or three words that occurs ``a`` >= ``least`` times, in
    pieces between punctuation marks and line ends, is cut in two; with ``l``
    and ``r`` occurrences of the parts, its score is a * a / (l * r) in
    millionths.  The cut with the lowest score counts, the first of equal ones.
    A phrase is left out if a longer one holds it and occurs at least ``share``
    per cent as often.  Columns: lang, rank (by score, then a, then phrase),
    phrase, a, l, r, n (the language's words) and score.  Word ids below
    ``hashed`` come from hashes, and colliding words get others, so that fewer
    ids change nothing but the work.

    Null texts are empty, a null lang is ``und``, repeated rows count each
    time, other columns don't matter, and an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    words = word_counts(docs, hashed)
    phrases = cut_lineage(phrase_counts(docs, words, least, hashed))
    often = words.filter(F.col("n") >= least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))

    def word(name: str) -> DataFrame:
        return often.select(F.col("id").alias(name), F.col("word").alias(f"word_{name}"), F.col("n").alias(f"n_{name}"))

    pairs, triples = phrases.filter("c = 0").drop("c"), phrases.filter("c != 0")
    longer = (triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
              .groupBy("a", "b").agg(F.max("n").alias("longer")))
    two = (pairs.join(longer, ["a", "b"], "left").filter(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))
           .join(word("b"), "b")
           .select("a", F.array("word_b").alias("rest"), "n", F.lit(None).cast("long").alias("left2"), F.col("n_b").alias("right1"),
                   F.lit(None).cast("long").alias("right2")))
    three = (triples.join(pairs.select("a", "b", F.col("n").alias("left2")), ["a", "b"])
             .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("right1")), ["b", "c"])
             .join(word("b"), "b").join(word("c"), "c")
             .select("a", F.array("word_b", "word_c").alias("rest"), "n", "left2", "right1", F.col("n_c").alias("right2")))
    first = often.select(F.col("id").alias("a"), "lang", F.col("word").alias("word_a"), F.col("n").alias("left1"))
    scored = (two.unionByName(three).join(first, "a")
              .withColumn("score1", _score(F.col("n"), F.col("left1"), F.col("right1")))
              .withColumn("score2", _score(F.col("n"), F.col("left2"), F.col("right2")))
              .withColumn("second", F.coalesce(F.col("score2") < F.col("score1"), F.lit(False))))
    found = scored.select(
        "lang", F.array_join(F.concat(F.array("word_a"), "rest"), " ").alias("phrase"), F.col("n").alias("a"),
        F.when(F.col("second"), F.col("left2")).otherwise(F.col("left1")).alias("l"),
        F.when(F.col("second"), F.col("right2")).otherwise(F.col("right1")).alias("r"),
        F.when(F.col("second"), F.col("score2")).otherwise(F.col("score1")).alias("score"))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    # The first phrases of a language are among the first of each share of it, so no task sorts a whole language.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    first_of_shares = found.withColumn("rank", F.row_number().over(shares)).filter(F.col("rank") <= top)
    return (first_of_shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
