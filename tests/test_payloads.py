"""Decoders: every response shape the feeds can land, one by one."""

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from feedmart.plans.payload_reports import payload_unknown_keys, quarantine_bad_payloads
from feedmart.sources import payloads as S
from feedmart.testing import spark_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "fetch_id long, page_no int, feed string, status int, body string, fetched_at timestamp"


def landed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def pos(fid, body, status=200):
    return (fid, 1, "positions", status, body, T0)


def test_classify(spark):
    rows = [pos(1, '{"a": 1}'), pos(2, None, None), pos(3, '{"a": 1}', 500), pos(4, '{"a":'), pos(5, "[1]"), pos(6, '"s"'), pos(7, None)]
    ok = {r["fetch_id"]: r["ok"] for r in S.classify_payloads(landed(spark, rows)).collect()}
    assert ok == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False}


def test_positions_all_or_nothing(spark):
    body = '{{"timestamp": {ts}, "iss_position": {{"latitude": {lat}, "longitude": "2"}}}}'
    rows = [
        pos(1, body.format(ts=1704067200, lat='"1.5"')),
        pos(2, body.format(ts=1704067200, lat="1.5")),
        pos(3, body.format(ts=1704067200, lat='"x"')),
        pos(4, body.format(ts=1704067200, lat="null")),
        pos(5, '{"timestamp": 1704067200, "iss_position": {"longitude": "2"}}'),
        pos(6, body.format(ts=1704067200, lat="1.5"), 500),
        pos(7, "{not json"),
        pos(8, body.format(ts="1704067200.9", lat="1.5")),
        pos(9, body.format(ts='"1704067200"', lat="1.5")),
        pos(10, body.format(ts='"1704067200.5"', lat="1.5")),
        pos(11, body.format(ts="true", lat="1.5")),
        pos(12, body.format(ts=1704067200, lat="true")),
    ]
    got = {r["fetch_id"]: r for r in S.decode_positions(landed(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 8, 9]
    assert got[1]["LATITUDE"] == 1.5 and got[2]["LATITUDE"] == 1.5 and got[1]["LONGITUDE"] == 2.0
    assert got[8]["API_TIMESTAMP"] == dt.datetime(2024, 1, 1)
    assert got[9]["API_TIMESTAMP"] == dt.datetime(2024, 1, 1)


def med(fid, body, status=200):
    return (fid, 1, "media", status, body, T0)


def test_media_lenient(spark):
    rows = [
        med(1, '{"title": "t", "date": "2024-01-02", "hdurl": "h", "extra": 1}'),
        med(2, "{}"),
        med(3, "[1]"),
        med(4, '{"date": "2024-01-02T03:00:00+02:00"}'),
    ]
    got = {r["fetch_id"]: r for r in S.decode_media(landed(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[1]["COPYRIGHT"] is None and got[1]["HD_URL"] == "h" and got[1]["APOD_DATE"] == dt.datetime(2024, 1, 2)
    assert all(v is None for k, v in got[2].asDict().items() if k not in ("fetch_id", "fetched_at"))
    assert got[4]["APOD_DATE"] == dt.datetime(2024, 1, 2, 1)


def test_media_bad_date_fails(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        S.decode_media(landed(spark, [med(1, '{"date": "yesterday"}')])).collect()


def test_presence_lists(spark):
    rows = [
        (1, 1, "presence", 200, '{"people": [{"name": " A ", "craft": "X"}, {"name": "B"}]}', T0),
        (2, 1, "presence", 200, '{"people": []}', T0),
        (3, 1, "presence", 200, '{"people": null}', T0),
        (4, 1, "presence", 200, '{"number": 0}', T0),
        (5, 1, "presence", 503, '{"people": [{"name": "C"}]}', T0),
    ]
    got = [(r["fetch_id"], r["NAME"], r["CRAFT"]) for r in S.decode_presence(landed(spark, rows)).collect()]
    assert sorted(got, key=str) == [(1, " A ", "X"), (1, "B", None)]


def page(fid, no, status=200, results="[{\"id\": 1}]", nxt='"more"'):
    body = None if status is None else '{"next": %s%s}' % (nxt, "" if results is None else f', "results": {results}')
    return (fid, no, "people", status, body, T0)


def test_people_pages_prefix(spark):
    rows = [
        page(1, 1), page(1, 2, 429), page(1, 3),
        page(2, 1), page(2, 2, results=None), page(2, 3, nxt="null"),
        page(3, 1), page(3, 2, results="null"), page(3, 3),
        page(4, 1), page(4, 3),
        page(5, 1, nxt='""'), page(5, 2),
        page(6, 1), page(6, 1),
    ]
    payloads = landed(spark, rows)
    records = S.decode_people_pages(payloads).groupBy("fetch_id").agg({"page_no": "collect_set"}).collect()
    got = {r["fetch_id"]: sorted(r[1]) for r in records}
    assert got == {1: [1], 2: [1, 3], 3: [1], 4: [1], 5: [1], 6: [1]}
    counts = S.decode_people_pages(payloads).groupBy("fetch_id").count().collect()
    assert {r["fetch_id"]: r["count"] for r in counts}[6] == 1
    done = {r["fetch_id"]: r for r in S.people_fetch_completeness(payloads).collect()}
    assert {k: v["complete"] for k, v in done.items()} == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False}
    assert done[2]["pages_read"] == 3 and done[2]["records"] == 2 and done[1]["pages_landed"] == 3

    reasons = {(r["fetch_id"], r["page_no"]): r["reason"] for r in quarantine_bad_payloads(payloads).collect()}
    assert reasons[(1, 2)] == "http_status" and reasons[(1, 3)] == "after_stop"
    assert reasons[(2, 2)] == "no_records" and reasons[(3, 2)] == "bad_fields" and reasons[(5, 2)] == "after_stop"


def test_people_record_fields(spark):
    rec = (
        '{"id": "7", "name": "N", "status": {"id": 1, "name": "Active"}, "agency": null, '
        '"date_of_birth": "1970-05-06", "last_flight": "2020-01-01T10:00:00Z", "in_space": true, "age": 50}'
    )
    rows = [page(1, 1, results=f"[{rec}]", nxt="null")]
    r = S.decode_people_pages(landed(spark, rows)).collect()[0]
    assert r["ID"] == 7 and r["NAME"] == "N" and r["AGENCY"] is None and r["IN_SPACE"] is True
    assert r["STATUS"] in ('{"id":1,"name":"Active"}',)
    assert r["DATE_OF_BIRTH"] == dt.date(1970, 5, 6) and r["LAST_FLIGHT"] == dt.datetime(2020, 1, 1, 10)


def test_unknown_keys(spark):
    rows = [
        (1, 1, "media", 200, '{"title": "t", "shiny": 1}', T0),
        (1, 1, "media", 200, '{"title": "t", "shiny": 1}', T0),
        (2, 1, "people", 200, '{"next": null, "results": [{"id": 1, "nick": "x"}, {"id": 2, "nick": "y"}, 5]}', T0),
    ]
    got = {(r["feed"], r["level"], r["json_key"]): r["responses"] for r in payload_unknown_keys(landed(spark, rows)).collect()}
    assert got == {("media", "body", "shiny"): 1, ("people", "record", "nick"): 1}


def test_odd_values_stop_no_load(spark):
    """Made-up responses: extreme timestamps, number text that only a cast takes, repeated keys, a time without a date."""
    from feedmart import session
    from feedmart.functions import loose_key
    from feedmart.sources.payloads import parse_instant_or_fail

    session.prepare(spark)
    bodies = [
        '{"timestamp": -9223372036854775808, "iss_position": {"latitude": "1", "longitude": "2"}}',
        '{"timestamp": 300000000000, "iss_position": {"latitude": "1", "longitude": "2"}}',
        '{"timestamp": 5, "iss_position": {"latitude": "1.5d", "longitude": "2"}}',
        '{"timestamp": 5, "iss_position": {"latitude": "0x1p3", "longitude": "2"}}',
        '{"timestamp": 5, "timestamp": 6, "iss_position": {"latitude": "-1.5e0", "longitude": 2}}',
    ]
    rows = spark.createDataFrame(
        [(i, 1, "positions", 200, b) for i, b in enumerate(bodies)], "fetch_id long, page_no int, feed string, status int, body string"
    ).withColumn("fetched_at", F.timestamp_seconds(F.lit(0)))
    got = S.decode_positions(rows).select("fetch_id", F.unix_seconds("API_TIMESTAMP").alias("t")).collect()
    assert sorted((r.fetch_id, r.t) for r in got) == [(1, 300000000000), (4, 6)]
    time_only = spark.createDataFrame([("12:30",)], "d string").select(parse_instant_or_fail(F.col("d"), "date"))
    with pytest.raises(Exception, match="unparseable date"):
        time_only.collect()
    # U+0903 is a mark of combining class 0.
    assert spark.createDataFrame([("a\u0903b",)], "n string").select(loose_key("n")).first()[0] == "ab"


def test_no_exchange_carries_page_bodies(spark, data_root):
    """Stored pages are decoded in place, with the same records as pages without a place."""
    payloads = spark.read.parquet(f"{data_root}/odd/payloads.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decoded = S.decode_people_pages(payloads)
        plan = decoded._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        stored = spark_rows(decoded)[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchanges and not any("body" in e for e in exchanges)
    in_memory = payloads.union(payloads.where("page_no = 1"))
    assert spark_rows(S.decode_people_pages(in_memory))[0] == stored
