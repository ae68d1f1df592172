"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC wall clock for all day and hour boundaries,
# and adaptive execution so joins against small per-key summaries become
# broadcasts at run time and skewed join partitions are split.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A JSON object that repeats a key is still an object; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a session the caller owns and return it."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored marts, snapshots, streaming checkpoints and ``DataFrame.checkpoint``
    files live below it, so every executor sees the same files. A session
    running in local mode without the setting gets a fresh temporary folder;
    on a cluster the setting is required, since a machine-local folder would
    not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context_dir = spark.sparkContext.getCheckpointDir()
    except Exception:
        context_dir = None
    if not root:
        root = context_dir
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="feedmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context_dir:
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            # Sessions without a local SparkContext take the folder from the setting.
            pass
    return str(root).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/feedmart-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Store a small intermediate table below :func:`checkpoint_root` and read it back.

    It is computed once, whatever uses it, and Spark plans its joins by the size
    of its files.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_during(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As :func:`stored`, for a table that only the block reads: it is deleted when the block ends."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
