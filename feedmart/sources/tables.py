"""Readers for stored tables and landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.schemas import PAYLOADS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_payloads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed responses from Parquet or JSON lines with the declared schema.

    Declaring the schema skips inference, so a scan over many files costs no
    extra pass, and column pruning reaches the files.
    """
    reader = spark.read.schema(PAYLOADS)
    return reader.format(fmt).load(path)
