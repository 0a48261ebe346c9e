"""From raw documents to training batches, one written table after each stage.

Languages are identified and unclear texts go, lines shared by many documents
stay only in the first of them, one document of each group of near-duplicates
stays, sources are mixed to their target weights, and the mix is packed into
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solwind.llm.language_id import identify_languages, train_language_model
from solwind.llm.line_dedup import drop_common_lines
from solwind.llm.mixing import WORD, mix_sources
from solwind.llm.ngram_join import near_duplicates
from solwind.llm.packing import pack_documents
from solwind.llm.queries import SOURCE_WEIGHTS
from solwind.session import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is clear; texts without letters go."""
    found = identify_languages(docs, train_language_model(docs))
    return found.filter("lang_accepted").select(docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, with each line that ten or more share only in the first of them; those left without words go.

    So one of many exact copies stays whole.
    """
    left = drop_common_lines(docs, keep_first=True).filter((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; a repeated row stays once."""
    first = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken."""
    copies = (mix_sources(docs, SOURCE_WEIGHTS).groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").cast("int").alias("_copies"))
              .filter("_copies > 0"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_taken")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the training batches."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_common_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_by_source),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
