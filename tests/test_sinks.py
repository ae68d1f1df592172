"""Storage: append, safe replace, skipped empty loads and the feed jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.plans import feeds, marts
from feedmart.plans.tracks import track_metrics
from feedmart.schemas import POSITION_LOG

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def log_rows(spark, n, day=1):
    rows = [(float(i), float(i), T0, T0.replace(day=day, minute=i)) for i in range(n)]
    return spark.createDataFrame(rows, POSITION_LOG)


def test_append_and_replace(spark, warehouse):
    log = warehouse.log("positions", POSITION_LOG, day_of="LOAD_TS")
    assert log.create_if_absent() is True and log.read().count() == 0
    assert log.append(log_rows(spark, 3)) == 3
    assert log.append(log_rows(spark, 2, day=2)) == 2
    assert log.read().count() == 5 and log.read().columns == POSITION_LOG.fieldNames()

    snap = warehouse.snapshot("raw", "things", POSITION_LOG)
    assert snap.read().count() == 0
    snap.replace(log_rows(spark, 3))
    snap.replace(log_rows(spark, 2))
    assert snap.read().count() == 2


def test_failed_replace_keeps_previous(spark, warehouse):
    snap = warehouse.snapshot("raw", "things", POSITION_LOG)
    snap.replace(log_rows(spark, 2))
    broken = log_rows(spark, 3).withColumn("LATITUDE", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(Exception):
        snap.replace(broken)
    assert snap.read().count() == 2


def test_append_is_seen_only_once_committed(spark, warehouse):
    log = warehouse.log("positions", POSITION_LOG, day_of="LOAD_TS")
    assert log.append(log_rows(spark, 3), batch_id=0) == 3
    broken = log_rows(spark, 3).withColumn("LATITUDE", F.when(F.col("LATITUDE") > 1, F.raise_error(F.lit("boom"))).cast("double"))
    with pytest.raises(Exception):
        log.append(broken, batch_id=1)
    # What an append leaves that stopped before its commit.
    log_rows(spark, 2).withColumn("LOAD_DATE", F.to_date("LOAD_TS")).write.partitionBy("LOAD_DATE").parquet(f"{log.path}/append_id={1:020d}-stopped0")
    assert log.read().count() == 3
    assert log.append(log_rows(spark, 2, day=2), batch_id=2) == 2
    assert log.append(log_rows(spark, 9), batch_id=0) == 3
    assert log.read().count() == 5 and log.append(log_rows(spark, 0)) == 0
    assert log.read(with_day=True).where("LOAD_DATE = date'2024-01-02'").count() == 2


def test_upsert_rewrites_only_touched_parts(spark, warehouse):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = warehouse.snapshot("marts", "counts", schema)
    table.replace(spark.range(500).selectExpr("id as k", "0L as v"))
    assert table.upsert(spark.createDataFrame([(3, 1), (700, 1), (700, 2)], schema), ["k"], batch_id=4)
    first = table.current()["parts"]
    assert table.upsert(spark.createDataFrame([(3, 5)], schema), ["k"], batch_id=4) is False
    reader = table.read()
    for batch in range(5, 12):
        assert table.upsert(spark.createDataFrame([(3, batch)], schema), ["k"], batch_id=batch)
        table.expire(keep=8)
    second = table.current()["parts"]
    assert len(first) == 64 and sum(first[p] != second[p] for p in first) == 1
    assert reader.where("k = 3").first()["v"] == 1
    assert table.read().where("v > 0").orderBy("k", "v").collect() == [(3, 11), (700, 1), (700, 2)]
    assert table.read().count() == 502
    table.expire(keep=1)
    assert table.read().count() == 502 and table.committed_batch() == 11
    assert len(table._versions.names()) == 1


def payload_rows(spark, rows):
    return spark.createDataFrame(rows, "fetch_id long, page_no int, feed string, status int, body string, fetched_at timestamp")


SPECS = [
    ("positions", "position_fixes", "append", "*/1 * * * *", [("api_timestamp", "s")], ["track_metrics"]),
    ("media", "media", "replace", "@daily", [("apod_date", None)], ["latest_media"]),
    ("people", "people", "replace", "@weekly", [], []),
    ("presence", "presence", "replace", "@daily", [], ["roster"]),
]
SPEC_SCHEMA = (
    "feed string, raw_table string, write_mode string, schedule string, "
    "timestamp_cols array<struct<name:string, unit:string>>, marts array<string>"
)


def test_refresh_feeds_modes(spark, warehouse):
    specs = spark.createDataFrame(SPECS, SPEC_SCHEMA)
    t1, t2 = T0, T0.replace(hour=5)
    body = '{"timestamp": 1704067200, "iss_position": {"latitude": "1", "longitude": "2"}}'
    landed = payload_rows(
        spark,
        [
            (1, 1, "positions", 200, body, t1),
            (2, 1, "positions", 200, body, t2),
            (3, 1, "media", 200, '{"title": "old", "date": "2024-01-01"}', t1),
            (4, 1, "media", 200, '{"title": "new", "date": "2024-01-02"}', t2),
            (5, 1, "media", 500, "oops", T0.replace(hour=9)),
            (6, 1, "presence", 200, '{"people": []}', T0.replace(hour=9)),
            (7, 1, "people", 200, '{"next": "x", "results": [{"id": 1, "name": "A"}]}', t1),
            (7, 2, "people", 429, "{}", t1),
        ],
    )
    result = {r["feed"]: r for r in feeds.refresh_feeds(spark, warehouse, specs, landed).collect()}
    assert (result["positions"]["action"], result["positions"]["rows_written"]) == ("appended", 2)
    assert (result["media"]["action"], result["media"]["rows_written"]) == ("replaced", 1)
    assert result["presence"]["action"] == "unchanged" and result["presence"]["marts_rebuilt"] == ["roster"]
    assert result["people"]["complete"] is False and result["people"]["rows_written"] == 1
    media = marts.raw_snapshot(warehouse, "media").read().collect()
    assert [r["TITLE"] for r in media] == ["new"] and media[0]["LOAD_TS"] == dt.datetime(2024, 1, 1, 5)
    assert marts.read_mart(warehouse, "latest_media").count() == 1
    log = marts.raw_position_log(warehouse).read()
    assert sorted(r["LOAD_TS"] for r in log.collect()) == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 5)]
    assert marts.read_mart(warehouse, "track_metrics").count() == 1
    quarantined = feeds.read_quarantine(warehouse)
    assert {r["reason"] for r in quarantined.collect()} == {"http_status", "no_records"}

    again = {r["feed"]: r for r in feeds.refresh_feeds(spark, warehouse, specs, landed.where("feed = 'presence'")).collect()}
    assert again["media"]["action"] == "unchanged"
    assert marts.raw_snapshot(warehouse, "media").read().count() == 1


def test_custom_feed_round_trip(spark, warehouse):
    # Made-up presence responses for the test, one of them failed.
    landed = payload_rows(
        spark,
        [
            (1, 1, "presence", 200, '{"number": 2, "message": "ok", "people": [{"name": "A"}, {"name": "B"}]}', T0),
            (2, 1, "presence", 200, '{"number": 5, "people": []}', T0.replace(day=2)),
            (3, 1, "presence", 503, "busy", T0.replace(day=2)),
            (4, 1, "media", 200, '{"title": "t"}', T0),
        ],
    )
    feed = feeds.headcount_feed()
    result = feeds.load_feed(spark, warehouse, feed, landed)
    assert (result.action, result.rows_written, result.marts_rebuilt) == ("appended", 2, ("headcount_daily",))
    rows = sorted(
        (r["NUMBER"], r["LISTED"], r["MESSAGE"])
        for r in warehouse.log(feed.raw_table, feed.schema, day_of="LOAD_TS").read().collect()
    )
    assert rows == [(2, 2, "ok"), (5, 0, None)]
    daily = {r["day"]: r["max_number"] for r in marts.read_mart(warehouse, "headcount_daily").collect()}
    assert daily == {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 2): 5}
    assert [r["reason"] for r in feeds.read_quarantine(warehouse).collect()] == ["http_status"]


def test_build_marts_describes_models(spark, warehouse, data_root):
    folder = f"{data_root}/sf0.001"
    counts = {
        r["model"]: (r["kind"], r["row_count"])
        for r in marts.build_marts(
            spark,
            warehouse,
            spark.read.parquet(f"{folder}/position_fixes.parquet"),
            spark.read.parquet(f"{folder}/media.parquet"),
            spark.read.parquet(f"{folder}/people.parquet"),
            spark.read.parquet(f"{folder}/presence.parquet"),
        ).collect()
    }
    assert [k for k, _ in counts.values()].count("view") == 3 and len(counts) == 6
    assert counts["track_metrics"][1] == marts.read_mart(warehouse, "track_metrics").count()
    view_field = spark.table("stage_media").schema["IMAGE_URL"]
    assert "comment" in view_field.metadata
    assert "comment" in marts.read_mart(warehouse, "roster").schema["IS_IN_SPACE"].metadata
    docs = warehouse.snapshot("meta", "docs").read()
    assert docs.where("column_name IS NULL").count() == 6
