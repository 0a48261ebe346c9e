"""The training-data jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solwind.llm.html_text import extract_text
from solwind.llm.language_id import identify_languages, train_language_model
from solwind.llm.line_dedup import drop_common_lines
from solwind.llm.mixing import mix_sources
from solwind.llm.ngram_join import near_duplicates
from solwind.llm.packing import pack_documents
from solwind.llm.phrase_mining import mine_phrases
from solwind.llm.quality_net import score_quality, train_quality_model
from solwind.llm.quality_rules import apply_policy, measure
from solwind.llm.samples import fold
from solwind.llm.secret_scan import FORMS, find_secrets, written_spans
from solwind.llm.suffix_tree import score_texts
from solwind.llm.vector_search import top_k

#: Sources in code point order take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates: texts that share three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a suffix tree learned from nine tenths of the documents."""
    docs = _table(spark, folder, "documents")
    scored = score_texts(docs, docs.filter(fold("doc_id", 10) != 0))
    return scored.withColumn("held_out", fold("doc_id", 10) == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, train_language_model(docs.filter(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_accepted").alias("accepted"))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in batches of similar length under a token budget."""
    return pack_documents(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels of two thirds of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, _table(spark, folder, "labels").filter(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the newest policy."""
    ledger = apply_policy(measure(_table(spark, folder, "documents")), 3)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("failed").bitwiseAND(F.lit(3)) != 0).alias("base_failed"), "kept", "failed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner-product matches of every hundredth embedding among all others."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share, as a digest."""
    kept = drop_common_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return mine_phrases(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and other random strings."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.col("secrets.kind")
    counts = [F.size(F.filter(kinds, F.lit(form.kind).eqNullSafe)).cast("long").alias(f"n_{form.kind}") for form in FORMS]
    known = F.filter("secrets", lambda s: s["rank"] < len(FORMS))
    return found.select("doc_id", *counts, F.sha2(written_spans(known), 256).alias("base_sha256"), written_spans(F.col("secrets")).alias("spans"))
