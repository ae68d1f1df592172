"""Intermediate tables of one run, stored where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart import session

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A fresh folder below ``spark.checkpoint.dir`` for one run's intermediate tables.

    A saved table cuts lineage, so a lost executor costs only the tasks it ran,
    and adaptive execution sees its measured size.
    """

    def __init__(self, spark: SparkSession, label: str):
        session.prepare(spark)
        # Text rows vary from one word to whole books: small Arrow batches bound a worker's memory.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        # Before texts are shuffled for a join, those without a partner are sifted out by a
        # Bloom filter of at most 2 MB, whatever the number of texts.
        for name, value in (("applicationSideScanSizeThreshold", "0"), ("creationSideThreshold", "1TB"), ("expectedNumItems", "2000000"), ("numBits", str(1 << 24))):
            spark.conf.set(f"spark.sql.optimizer.runtime.bloomFilter.{name}", value)
        self.spark = spark
        self.root = session.new_work_dir(spark, label)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Store ``df``, in a folder for each value of ``by``, and return a DataFrame that reads it back."""
        path = f"{self.root}/{name}"
        # Once the table is stored, nothing reads the shuffle files that led to it; they would
        # otherwise stay on the executors' disks until the driver collects its garbage.
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path, partitionBy=by)
        finally:
            self.spark.conf.set(CLEANUP, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run saved and no longer reads, or parts of them (``table/column=value``)."""
        jvm = self.spark._jvm
        for name in names:
            if name.split("/")[0] in self._made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)
