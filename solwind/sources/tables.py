"""Declared-schema readers for the telemetry tables.

Every table is read with its declared schema, never an inferred one, so a
file with a drifting type fails loudly at the scan instead of half-way
through a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solwind.schema import CLEAN_READINGS_COLUMNS, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with the table's declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def input_version(spark: SparkSession, base_dir: str, names=("readings", "sites")) -> tuple:
    """The folder with a digest of the named tables' files (path, size, time
    of change): equal as long as results over them stay current.  Only file
    listings are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(base_dir, n) for n in names])
    return (base_dir, *files.agg(F.count("path"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def write_readings(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a readings-layout table as Parquet."""
    df.write.mode(mode).parquet(path)


# The stored clean readings table is partitioned by calendar month, so a
# correction merge rewrites only the months it touches.
PARTITION_COLUMN = "reading_month"
# Marks the keys that a correction deleted.  They stay on record with their
# received_at, so that an older delivery can't bring them back.
DELETED_COLUMN = "deleted"


def partition_value(ts="timestamp") -> F.Column:
    """The partition of a reading: its month as 'yyyy-MM'."""
    return F.date_format(F.col(ts), "yyyy-MM")


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Write a clean readings table partitioned by month.  The rebalance
    hint lets adaptive execution split a large month into several files and
    merge small ones, instead of one file per month and task.  A full load
    replaces the whole table: months that the new data lacks go."""
    clean.withColumn(DELETED_COLUMN, F.lit(False)).withColumn(PARTITION_COLUMN, partition_value()).hint("rebalance", PARTITION_COLUMN) \
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PARTITION_COLUMN).parquet(path)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean readings, without deleted keys."""
    return spark.read.parquet(path).filter(~F.col(DELETED_COLUMN)).select(*CLEAN_READINGS_COLUMNS)


def write_splits(df: DataFrame, path: str) -> None:
    """Write a table with a ``split`` column, one folder per split, so a
    reader of one split prunes the others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(path)


def read_splits(spark: SparkSession, path: str, splits=("train", "val", "test")) -> DataFrame:
    """The rows of the listed splits; the filter prunes the other folders."""
    return spark.read.parquet(path).filter(F.col("split").isin(list(splits)))
