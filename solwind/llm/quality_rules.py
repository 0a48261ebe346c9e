"""Quality rules as a bitmask ledger.

Every rule runs once over every document.  The ledger stores the measurements
and one long whose bits say which rules failed, so a policy, which is a set
of rules, or its next version, is applied later without reading a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solwind.session import cut_lineage

#: Each rule's failure; its place in this order is its bit.  Add rules at the end only.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}
BASE = ["too_few_words", "repeated_words"]
#: A document is kept if it fails none of its policy's rules.
POLICIES = {1: BASE, 2: [*BASE, "many_symbols", "repeated_lines"], 3: list(RULES)}


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def measure(docs: DataFrame, window: int = 5) -> DataFrame:
    """The ledger of ``docs`` (doc_id, text): measurements and ``failed``, the bits of the rules a document fails.

    n_repeat_words counts the words inside runs of ``window`` words found
    twice or more in the text, the first run included.  A null or empty text
    has no words and fails the first rule.  Other columns are ignored.  The
    ledger is written once under the shared checkpoint folder, so filters on
    it never run a rule again.
    """
    word = lambda i: F.col("words")[i]
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id",
        F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    runs = F.when(F.size("words") >= window, F.transform(
        F.sequence(F.lit(0), F.size("words") - window), lambda i: F.xxhash64(*[word(i + j) for j in range(window)])))
    hashed = split.select(
        "doc_id", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(runs, F.array().cast("array<bigint>")).alias("runs"))
    # Sorting brings equal runs together; texts without any skip it.
    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    counts = ["doc_id", "n_words", "word_chars", "n_lines", "n_symbols", "n_capitals", "n_dup_lines"]
    ordered = hashed.select(*counts, F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed).alias("placed"))
    beside = lambda t, k: F.coalesce(F.get("placed", k)["run"] == t["run"], F.lit(False))
    twice = F.filter("placed", lambda t, k: beside(t, k - 1) | beside(t, k + 1))
    found = ordered.select(*counts, F.array_sort(F.transform(twice, lambda t: t["at"])).alias("at"))
    covered = F.aggregate(F.transform("at", lambda p, k: F.least(F.lit(window), F.coalesce(p - F.get("at", k - 1), F.lit(window)))),
                          F.lit(0), lambda total, n: total + n)
    measured = found.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return cut_lineage(measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits)))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """The ledger with ``kept``: no rule of this policy version failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The second figure is what leaving the rule out would bring back.
    """
    chosen = POLICIES[version]
    held = F.col("failed").bitwiseAND(F.lit(mask(chosen)))
    patterns = ledger.groupBy(held.alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in chosen]))
    return (patterns.select("failed", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fails"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this")))
