"""Session settings and the shared folder for lineage cuts and scratch tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session zone (zone-less timestamps stay
# wall-clock), adaptive execution with skew-join splitting, Arrow transfer for
# the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # One task per core: Python workers use one BLAS thread each.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def run_wide_rows_fast(spark: SparkSession) -> None:
    """Let Spark split the generated code of very wide rows.

    Java never compiles a method above 8,000 bytes, and takes long over one that
    is nearly as large, so that reading a table of 70 columns in one generated
    method is several times slower for it.  Beyond this limit Spark works
    operator by operator, in small methods; results are the same.  It holds for
    the session from then on."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "4000")


def build_session(master: str | None = None, app_name: str = "solwind",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without either gets a fresh folder of
    its own; a cluster session without one is an error, because a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = (spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
                  or sc.getCheckpointDir())
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    own = tempfile.mkdtemp(prefix="solwind-checkpoints-")
    sc.setCheckpointDir(own)
    return own


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that :func:`scratch_path` has just named, once its
    rows are stored where they belong."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back, dropping its lineage.

    The plan runs once; a lost executor later re-reads the saved files
    instead of recomputing the plan; and, unlike a checkpointed RDD, the
    saved table still lets Catalyst prune columns and push filters into the
    scan.  Use :func:`checkpoint_partitions` where the partition layout
    itself must survive.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def checkpoint_partitions(df):
    """A reliable checkpoint that keeps ``df``'s partitions as they are.

    The frame is persisted first, so computing it for the checkpoint and
    writing the checkpoint files share one pass.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
