"""Load transforms: timestamps, names and fitting records to a raw table."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from feedmart.plans import load as L


def test_epoch_and_text_timestamps(spark):
    df = spark.createDataFrame(
        [(1704067200, "2024-01-02T03:00:00+02:00", "2024-01-05")], "API_TIMESTAMP long, A string, B string"
    )
    out = L.apply_timestamp_specs(df, [("api_timestamp", "s"), ("A", None), ("B", None), ("missing", "s")]).first()
    assert out["API_TIMESTAMP"] == dt.datetime(2024, 1, 1)
    assert out["A"] == dt.datetime(2024, 1, 2, 1)
    assert out["B"] == dt.datetime(2024, 1, 5)
    ms = L.parse_epoch(spark.createDataFrame([(1704067200123,)], "t long"), "t", "ms").first()["t"]
    assert ms == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)


def test_bad_timestamp_text_fails_the_load(spark):
    df = L.parse_timestamp(spark.createDataFrame([("not a date",)], "d string"), "d")
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.collect()


def test_uppercase_and_collisions(spark):
    assert L.uppercase_columns(spark.createDataFrame([(1, 2)], "a int, b int")).columns == ["A", "B"]
    with pytest.raises(ValueError):
        L.uppercase_columns(spark.createDataFrame([(1, 2)], "a int, `A` int"))


def test_conform_to_schema(spark):
    schema = T.StructType([T.StructField("X", T.LongType()), T.StructField("Y", T.StringType())])
    out = L.conform_to_schema(spark.createDataFrame([(7, 1)], "X int, k int"), schema, keep=["k"])
    assert out.columns == ["k", "X", "Y"] and out.first()["Y"] is None and out.schema["X"].dataType == T.LongType()
    with pytest.raises(ValueError):
        L.conform_to_schema(spark.createDataFrame([(1,)], "Z int"), schema)


def test_stamp_load_ts_uses_fetch_time(spark):
    t = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    out = L.stamp_load_ts(spark.createDataFrame([(t,), (t,)], "fetched_at timestamp"), "fetched_at")
    assert {r["LOAD_TS"] for r in out.collect()} == {dt.datetime(2024, 1, 1, 5)}
