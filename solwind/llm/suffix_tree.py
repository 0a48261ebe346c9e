"""Language-model scores from a probabilistic suffix tree.

Symbols are the bytes of a text's words, each word followed by a space and
the text by an end mark, with A-Z as a-z.  The tree predicts the next symbol
from the longest context that it keeps, of ``DEPTH`` symbols at most.  A context
is kept if its next-symbol distribution diverges from that of its shorter suffix
by more than its own parameters cost, so contexts grow longer where the corpus
supports them.  Distributions are smoothed with those of the next shorter kept
context.

The tree is a table and grows with the corpus.  Tasks hold only the
probabilities that texts need most often; the others are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solwind.llm.text_arrays import flat_bytes, slices, small_batches, word_hashes
from solwind.session import cut_lineage

DEPTH = 5
SYMBOLS = 256
#: Symbols in context and words whose probabilities every task holds; those of all others are joined.
HELD_SYMBOLS, HELD_WORDS = 1 << 19, 1 << 16
END_OF_TEXT = 0

def contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the ``DEPTH`` before it, packed into 48 bits with the symbol lowest, and each row's first place."""
    texts = [b" ".join([*(t or "").encode().lower().split(), b"\n"]) for t in column.to_pylist()]
    stream = np.frombuffer((b"\0" * DEPTH).join([b"", *texts]), np.uint8)
    length = np.array([len(t) for t in texts])
    packed = np.zeros(len(stream), np.uint64)
    for back in range(DEPTH + 1):
        packed[back:] |= stream[: len(stream) - back].astype(np.uint64) << np.uint64(8 * back)
    real = np.ones(len(stream), bool)
    first = np.cumsum(length + DEPTH) - length
    real[(first[:, None] - 1 - np.arange(DEPTH)).ravel()] = False
    return packed[real], np.cumsum(length) - length


def largest(rows: DataFrame, value: str, size: str, room: int) -> DataFrame:
    """The rows with the largest ``value``, as many classes of similar values as have ``room`` by the sum of ``size``.

    Only the classes' sums reach the driver, so nothing is ordered.
    """
    group = F.floor(F.log(value) * 16)
    cut, used = float("inf"), 0
    for r in sorted(rows.groupBy(group.alias("g")).agg(F.sum(size).alias("size")).collect(), key=lambda r: -r["g"]):
        used += r["size"]
        if used > room:
            break
        cut = r["g"]
    return rows.filter(group >= cut)


def count_corpus(training: DataFrame, docs: DataFrame) -> DataFrame:
    """Counts over all of both tables (text): word (true: a word hash, false: packed symbols), key, n in training, used in docs.

    Words are counted in ``training`` only.
    """

    def counter(learn: bool):
        def count(batches):
            for batch in slices(batches, max_bytes=4 << 20):
                tables = [(False, contexts(batch.column("text"))[0])]
                if learn:
                    words, _ = word_hashes(*flat_bytes(batch.column("text")))
                    tables.append((True, np.append(words, np.full(len(batch), END_OF_TEXT, np.uint64))))
                for word, keys in tables:
                    found, n = np.unique(keys, return_counts=True)
                    none = np.zeros(len(found), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), word)), pa.array(found.astype(np.int64)),
                         pa.array(n if learn else none), pa.array(none if learn else n)], names=["word", "key", "n", "used"])

        return count

    schema = "word boolean, key long, n long, used long"
    counted = training.select("text").mapInArrow(counter(True), schema).unionByName(docs.select("text").mapInArrow(counter(False), schema))
    return cut_lineage(counted.groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("used").alias("used")))


def symbol_probabilities(counts: DataFrame) -> DataFrame:
    """``counts`` of packed symbols (key, n, used) with ``p``, each symbol's probability under the tree.

    The tree has every context that passes the divergence test.  Keys with n = 0
    were never seen and take what their contexts leave for unseen symbols.
    """
    low = lambda length: F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1))
    levels = [counts]
    for d in range(DEPTH, 0, -1):
        levels.append(cut_lineage(levels[-1].groupBy(low(d).alias("key")).agg(F.sum("n").alias("n"), F.sum("used").alias("used"))))
    known = None
    for d, level in enumerate(reversed(levels)):
        if known is None:
            nodes = level.withColumn("share", F.lit(1 / SYMBOLS)).withColumn("shorter", F.lit(1 / SYMBOLS))
        else:
            # A suffix has at most as many longer keys as there are symbols, so no key of this join is hot.
            suffixes = known.select(F.col("key").alias("suffix"), "share", F.col("p").alias("shorter"))
            nodes = level.withColumn("suffix", low(d)).join(suffixes, "suffix").drop("suffix")
        context = Window.partitionBy(F.shiftright("key", 8))
        nodes = (nodes.withColumn("total", F.sum("n").over(context))
                 .withColumn("kinds", F.sum((F.col("n") > 0).cast("long")).over(context))
                 .withColumn("gain", F.sum(F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("total") / F.col("share")))).over(context)))
        kept = (F.col("total") > 0) & (F.lit(d == 0) | (F.col("gain") > F.col("kinds") * F.log("total") / 2))
        smoothed = (F.col("n") + F.col("kinds") * F.col("shorter")) / (F.col("total") + F.col("kinds"))
        known = cut_lineage(nodes.select(
            "key", "n", "used", F.when(F.col("total") > 0, F.col("n") / F.col("total")).alias("share"),
            F.when(kept, smoothed).otherwise(F.col("shorter")).alias("p")))
    return known.select("key", "n", "used", "p")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the log10 probability of the text under the suffix tree,
    ``base_score`` that under single word frequencies with 0.1 added to each
    count.  Tokens are words and one end per text; known ones occur in
    ``training`` (text).  A null text scores as an empty one, which is just
    an end.  Without training rows every symbol is equally likely.
    """
    spark = docs.sparkSession
    small_batches(spark)
    counts = count_corpus(training, docs)
    vocabulary = counts.filter("word").select("key", F.col("n").alias("c"))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    below = total + 0.1 * (distinct + 1)
    symbols = symbol_probabilities(counts.filter("not word").drop("word")).filter("used > 0").select("key", "used", F.log10("p").alias("value"))
    words = vocabulary.select("key", "c", F.log10((F.col("c") + 0.1) / below).alias("value"))

    def most_used(table: DataFrame, count: str, room: int) -> tuple[np.ndarray, np.ndarray]:
        held = largest(table.withColumn("one", F.lit(1)), count, "one", room).select("key", "value").toPandas()
        keys = held["key"].to_numpy(np.int64).astype(np.uint64)
        order = np.argsort(keys)
        return keys[order], held["value"].to_numpy(float)[order]

    shared = spark.sparkContext.broadcast((most_used(symbols, "used", HELD_SYMBOLS), most_used(words, "c", HELD_WORDS)))

    def look_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are held, and their values (0 for the others)."""
        keys, values = table
        if not len(keys):
            return np.zeros(len(wanted), bool), np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        held = keys[at] == wanted
        return held, np.where(held, values[at], 0.0)

    def others(held: np.ndarray, keys: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Each row's keys that aren't held."""
        offsets = np.concatenate([[0], np.cumsum(~held)[ends - 1]]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[~held].astype(np.int64)))

    def score(batches):
        held_symbols, held_words = shared.value
        for batch in slices(batches, max_bytes=2 << 20):
            packed, first = contexts(batch.column("text"))
            found, model = look_up(held_symbols, packed)
            words, n = word_hashes(*flat_bytes(batch.column("text")))
            ends = np.cumsum(n + 1)
            tokens = np.insert(words, np.cumsum(n), np.uint64(END_OF_TEXT))
            known, base = look_up(held_words, tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(n + 1, pa.int64()),
                 pa.array(np.add.reduceat(known.astype(np.int64), ends - n - 1)), pa.array(np.add.reduceat(base, ends - n - 1)),
                 pa.array(np.add.reduceat(model, first)), others(known, tokens, ends),
                 others(found, packed, np.append(first[1:], len(packed)))],
                names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "rare_symbols"])

    scored = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, rare_symbols array<long>"))
    # Keys outside the held ones are rare, so no key of these joins is hot.
    rare = (scored.select("row", F.explode("rare").alias("key")).join(vocabulary, "key", "left").groupBy("row")
            .agg(F.count("c").alias("known"), F.sum(F.log10((F.coalesce("c", F.lit(0)) + 0.1) / below)).alias("base")))
    rare_symbols = (scored.select("row", F.explode("rare_symbols").alias("key")).join(symbols.select("key", "value"), "key")
                    .groupBy("row").agg(F.sum("value").alias("model")))
    return (scored.drop("rare", "rare_symbols").join(rare, "row", "left").join(rare_symbols, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("model", F.lit(0.0))).alias("score")))
