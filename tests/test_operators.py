"""Small operators, and the ordered scan on a general ordering."""

import datetime as dt

from pyspark.sql import functions as F

from feedmart import operators as O
from feedmart.plans.tracks import log_track_metrics
from feedmart.schemas import PAYLOADS
from feedmart.sources.tables import scan_payloads
from feedmart.testing import spark_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_sorting_and_limits(spark):
    df = spark.createDataFrame([(1, T0), (2, None), (3, T0.replace(hour=2))], "id int, ts timestamp")
    assert [r["id"] for r in O.sort_desc(df, "ts").collect()] == [2, 3, 1]
    assert [r["id"] for r in O.latest_rows(df, "ts").collect()] == [3]
    assert O.latest_rows(df.limit(0), "ts").count() == 0
    assert O.first_row(df, [F.col("id").desc()]).first()["id"] == 3
    assert O.row_count(df.limit(0)).first()["row_count"] == 0


def test_casts_and_flags(spark):
    df = spark.createDataFrame([("1.5", True), ("2", False)], "x string, f boolean")
    assert O.cast_columns(df, {"x": "double"}).dtypes == [("x", "double"), ("f", "boolean")]
    assert O.filter_flag(df, "f").count() == 1 and O.filter_flag(df, "f", show_all=True).count() == 2
    assert O.filter_not_null(spark.createDataFrame([(None,), (float("nan"),)], "x double"), ["x"]).count() == 1


def test_at_max_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None)], "id int, d int")
    assert sorted(r["id"] for r in O.at_max(df, "d").collect()) == [2, 3]
    assert O.at_max(df.where("d is null"), "d").count() == 0


def test_general_ordering_bucketed_equals_whole(spark, data_root):
    fixes = spark.read.parquet(f"{data_root}/odd/position_fixes.parquet")
    log = fixes.select(
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        F.col("api_timestamp").alias("API_TIMESTAMP"),
        F.col("load_ts").alias("LOAD_TS"),
    )
    assert spark_rows(log_track_metrics(log, rows_per_bucket=300))[0] == spark_rows(log_track_metrics(log))[0]


def test_scan_by_logical_name(spark, warehouse):
    from feedmart.schemas import PRESENCE

    table = warehouse.snapshot("raw", "presence", PRESENCE)
    table.replace(spark.createDataFrame([("A", "X", T0)], PRESENCE))
    assert warehouse.scan("raw", "presence", PRESENCE).count() == 1
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("some_view")
    assert warehouse.scan("views", "some_view").count() == 1


def test_a_burst_at_one_time_is_split(spark):
    """5,000 of 5,080 rows share one time: buckets still hold about equally many rows, in order."""
    rows = spark.range(5080).select(
        F.lit(1).cast("long").alias("k"),
        F.timestamp_seconds(F.when(F.col("id") < 40, F.col("id") * 1000).when(F.col("id") < 5040, 50_000).otherwise(F.col("id") * 100)).alias("t"),
        F.col("id"),
    )
    seq = O.KeyedSequence(rows, ["k"], ["t", "id"], rows_per_bucket=100)
    buckets = seq._bucketed().groupBy("_seq_bucket").agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("_seq_bucket").collect()
    assert max(b.n for b in buckets) <= 200
    assert all(a.hi < b.lo for a, b in zip(buckets, buckets[1:], strict=False))


def test_each_hot_key_is_cut_by_its_own_size(spark):
    rows = spark.range(4050).selectExpr("if(id < 50, 1L, 2L) as k", "timestamp_micros(id * id * 1000) as ts", "id")
    seq = O.KeyedSequence(rows, ["k"], ["ts", "id"], rows_per_bucket=40)
    lagged = seq.lag().persist()
    sizes = {(r.k, r._seq_bucket): r["count"] for r in lagged.groupBy("k", "_seq_bucket").count().collect()}
    assert sum(k == 1 for k, _ in sizes) == 2 and sum(k == 2 for k, _ in sizes) == 100
    assert max(sizes.values()) <= 60
    assert lagged.where("prev is null").count() == 2
    assert lagged.where("prev.id <> id - 1").count() == 0


def test_landed_files_are_read_with_their_declared_schema(spark, tmp_path):
    path = str(tmp_path / "landed")
    spark.createDataFrame([(1, "media", "{}")], "fetch_id int, feed string, body string").write.json(path)
    rows = scan_payloads(spark, path, "json")
    assert rows.schema == PAYLOADS and rows.first()["feed"] == "media"
    assert O.project_rename(rows, {"id": "fetch_id"}).columns == ["id"]
