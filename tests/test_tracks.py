"""Track mart: golden legs, the bucketed ordered scan, sessions and gaps."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedmart.plans import tracks
from feedmart.testing import normalized_rows, spark_rows

D = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(h, m, s, us=0):
    return D.replace(hour=h, minute=m, second=s, microsecond=us)


# Fixes of one object: (seq, lat, lon, load time) and the expected leg, as
# (km, km/h), or None when the fix yields no row.
GOLDEN = [
    (1, 0.0, 0.0, at(0, 0, 0), None),
    (2, 0.0, 4.0, at(0, 1, 0), (444.7804, 26686.82)),
    (3, 0.0, 4.0, at(0, 2, 0), (0.0, 27600.0)),
    (4, 0.0, 5.0, at(0, 2, 0, 900000), (111.1951, 27600.0)),
    (5, 0.0, 6.0, at(0, 2, 1, 100000), (111.1951, 400302.36)),
    (6, None, 7.0, at(0, 3, 0), (None, 27600.0)),
    (7, 0.0, 179.0, at(0, 4, 0), None),
    (8, 0.0, -179.0, at(0, 5, 0), (222.3902, 13343.41)),
    (9, 0.0, 1.0, at(1, 5, 0), (20015.1182, 20015.12)),
    (10, 45.0, 1.0, at(2, 5, 0), (5003.7796, 5003.78)),
]
SCHEMA = "fix_id long, track_id long, latitude double, longitude double, api_timestamp timestamp, load_ts timestamp"


def golden_fixes(spark, track=7):
    rows = [(seq, track, lat, lon, None, ts) for seq, lat, lon, ts, _ in GOLDEN]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 3, 1_000_000])
def test_golden_legs(spark, rows_per_bucket):
    got = {
        r["fix_id"]: r
        for r in tracks.track_metrics(golden_fixes(spark), rows_per_bucket=rows_per_bucket).collect()
    }
    for seq, _, _, _, expected in GOLDEN:
        if expected is None:
            assert seq not in got
            continue
        km, kph = expected
        row = got[seq]
        if km is None:
            assert row["DISTANCE_TRAVELED_KM"] is None
        else:
            assert row["DISTANCE_TRAVELED_KM"] == pytest.approx(km, abs=1e-4)
        assert row["SPEED_KPH"] == pytest.approx(kph, abs=1e-2)
    assert len(got) == 8


def test_current_position_labels(spark):
    metrics = tracks.track_metrics(golden_fixes(spark), keep_prev=True)
    row = tracks.current_position(metrics).collect()
    assert len(row) == 1
    assert row[0]["fix_id"] == 10
    assert row[0]["TIME_LABEL"] == "02:05:00 UTC"
    assert row[0]["SPEED_LABEL"] == "5,004 km/h"


def test_zero_or_one_fix_gives_no_position(spark):
    one = golden_fixes(spark).where("fix_id = 1")
    assert tracks.current_position(tracks.track_metrics(one)).count() == 0
    assert tracks.current_position_global(tracks.global_track_metrics(one.limit(0))).count() == 0


def test_repeated_fix_newest_leg_is_the_copy(spark):
    rows = [(1, 1, 0.0, 0.0, None, at(0, 0, 0)), (2, 1, 0.0, 1.0, None, at(0, 1, 0)), (2, 1, 0.0, 1.0, None, at(0, 1, 0))]
    metrics = tracks.track_metrics(spark.createDataFrame(rows, SCHEMA), keep_prev=True)
    assert metrics.count() == 2
    newest = tracks.current_position(metrics).collect()[0]
    assert newest["DISTANCE_TRAVELED_KM"] == 0.0 and newest["SPEED_KPH"] == 27600.0


@pytest.fixture(scope="module")
def fixes(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/position_fixes.parquet")


def test_bucketed_scan_equals_single_window(spark, fixes):
    """Cutting hot tracks into many small buckets changes nothing."""
    whole = spark_rows(tracks.track_metrics(fixes))[0]
    cut = spark_rows(tracks.track_metrics(fixes, rows_per_bucket=50))[0]
    assert whole == cut
    g_whole = spark_rows(tracks.global_track_metrics(fixes))[0]
    g_cut = spark_rows(tracks.global_track_metrics(fixes, rows_per_bucket=97))[0]
    assert g_whole == g_cut


def test_bucketed_scan_matches_pandas(spark, fixes):
    pdf = fixes.toPandas().sort_values(["track_id", "load_ts", "fix_id"], kind="stable")
    prev = pdf.groupby("track_id")["load_ts"].shift()
    expected_gaps = int(((pdf["load_ts"].astype("int64") // 10**9 - prev.astype("int64") // 10**9) > 600)[prev.notna()].sum())
    assert tracks.track_gaps(fixes, rows_per_bucket=40).count() == expected_gaps


def test_sessions_with_small_buckets_equal_default(spark, fixes):
    a = spark_rows(tracks.track_sessions(fixes))[0]
    b = spark_rows(tracks.track_sessions(fixes, rows_per_bucket=25))[0]
    assert a == b
    total = tracks.track_sessions(fixes).agg(F.sum("fixes")).first()[0]
    assert total == fixes.count()


def test_global_plan_is_not_single_partition(spark, fixes):
    """The single-object sequence is windowed per time bucket, never over one partition."""
    plan = tracks.global_track_metrics(fixes, rows_per_bucket=100)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # Only the per-bucket summary (one row per bucket) may meet in one partition.
            assert "_seq_bucket" in lines[i + 1] and "max_by" in lines[i + 1], lines[i : i + 2]
    assert "Python" not in plan


def test_stage_positions_zone_less_source_time(spark):
    staged = tracks.stage_positions(
        spark.createDataFrame([(1, 2, 1.0, 2.0, at(3, 4, 5), at(3, 4, 6))], SCHEMA)
    ).collect()[0]
    assert staged["API_TIMESTAMP"] == dt.datetime(2024, 1, 1, 3, 4, 5)


def test_daily_summary_defaults(spark):
    summary = tracks.daily_track_summary(tracks.track_metrics(golden_fixes(spark))).collect()[0]
    assert summary["legs"] == 8
    assert summary["max_speed_kph"] == pytest.approx(400302.36, abs=0.01)


def test_normalized_rows_sorts_nulls():
    import pandas as pd

    rows, cols = normalized_rows(pd.DataFrame({"a": [None, 1.0]}))
    assert rows == [(1.0,), (None,)] and cols == ["a"]


def test_hot_object_with_one_load_time_is_still_split(spark):
    """A backfill stamped with one load time: buckets cut on (time, fix id)."""
    rows = [(i, 1, float(i % 7), float(i % 11), None, T_BULK) for i in range(60)]
    rows += [(100 + i, 2, 1.0, 2.0, None, T_BULK + dt.timedelta(seconds=i)) for i in range(5)]
    fixes = spark.createDataFrame(rows, SCHEMA)
    from feedmart.operators.sequence import lag_struct

    bucketed = lag_struct(fixes, ["track_id"], ["load_ts", "fix_id"], ["latitude"], rows_per_bucket=10, keep_buckets=True)
    buckets = bucketed.where("track_id = 1").select("_seq_bucket").distinct().count()
    assert buckets >= 5
    assert spark_rows(tracks.track_metrics(fixes, rows_per_bucket=10))[0] == spark_rows(tracks.track_metrics(fixes))[0]


T_BULK = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", range(4))
def test_current_positions_need_only_the_last_stretch(spark, seed):
    """Objects with repeated and unlocated fixes anywhere, at their ends above all."""
    rng = random.Random(seed)
    rows, fix_id = [], 0
    for track in range(60):
        for _ in range(rng.randint(1, 6)):
            fix_id += 1
            place = rng.choice([(1.0, 2.0), (rng.random() * 50, 3.0), (None, 4.0), (5.0, None)])
            time = dt.datetime(2024, 1, 1, 0, 0, rng.randint(0, 5))
            rows += [(fix_id, track, *place, time, time)] * rng.choice([1, 1, 1, 2, 3])
    fixes = spark.createDataFrame(rows, "fix_id long, track_id long, latitude double, longitude double, api_timestamp timestamp, load_ts timestamp")
    for by_track, metrics, newest in ((True, tracks.track_metrics, tracks.current_position), (False, tracks.global_track_metrics, tracks.current_position_global)):
        last = tracks.last_stretch(fixes, by_track)
        assert last.count() < fixes.count()
        assert spark_rows(newest(metrics(last, keep_prev=True)))[0] == spark_rows(newest(metrics(fixes, keep_prev=True)))[0]


def test_resampled_positions(spark, data_root):
    start = dt.datetime(2024, 1, 1)

    def fix(i, track, seconds, lat, lon, loaded=0):
        return i, track, lat, lon, None if seconds is None else start + dt.timedelta(seconds=seconds), start + dt.timedelta(hours=1 + loaded)

    rows = [
        fix(1, 1, 30, 0.0, 179.0), fix(2, 1, 90, 0.0, -178.0),  # across the antimeridian
        fix(3, 2, 0, 10.0, 180.0), fix(4, 2, 240, 50.0, 0.0), fix(5, 2, 240, 10.0, -180.0, 1), fix(5, 2, 240, 10.0, -180.0, 1),
        fix(6, 3, 10, 1.0, 1.0), fix(7, 3, 611, 2.0, 2.0),  # a gap too long
        fix(8, 4, 50, 91.0, 0.0), fix(9, 4, None, 1.0, 1.0), fix(10, 4, 70, None, 1.0),
        fix(11, 5, 0, 0.0, 0.0), fix(12, 5, 180, 0.0, 90.0), fix(13, 5, 240, 90.0, 7.0),
    ]
    fixes = spark.createDataFrame(rows, "fix_id long, track_id long, latitude double, longitude double, api_timestamp timestamp, load_ts timestamp")
    found = {(r.track_id, (r.minute - start).seconds // 60): (round(r.LATITUDE, 9), round(r.LONGITUDE, 9), r.measured) for r in tracks.resample_tracks(fixes).collect()}
    assert found == {
        (1, 1): (0, -179.5, False),
        **{(2, m): (10, -180, m in (0, 4)) for m in range(5)},
        (5, 0): (0, 0, True), (5, 1): (0, 30, False), (5, 2): (0, 60, False), (5, 3): (0, 90, True), (5, 4): (90, 7, True),
    }
    odd = spark.read.parquet(f"{data_root}/odd/position_fixes.parquet")
    assert spark_rows(tracks.resample_tracks(odd, rows_per_bucket=50))[0] == spark_rows(tracks.resample_tracks(odd))[0]
    assert tracks.resample_tracks(odd).groupBy("track_id", "minute").count().where("count > 1").count() == 0


def test_resampling_orders_fixes_with_one_exchange(spark, data_root, capsys):
    """Fixes are read once for their positions, and dealt out by object once, unless an object is cut."""
    fixes = spark.read.parquet(f"{data_root}/odd/position_fixes.parquet")
    tracks.resample_tracks(fixes).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1, plan


def test_resampled_odd_fixes(spark):
    """Copies, a fix loaded again elsewhere, fixes without object, times within a second, and an object that only repeats."""
    start = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, 0.0, 0.0, 0.0, 5), (1, 1, 0.0, 0.0, 0.0, 5), (2, 1, 0.0, 9.0, 120.0, 5), (3, 1, 0.0, 2.0, 120.0, 6),
        (4, None, 0.0, 0.0, 30.0, 5), (5, None, 0.0, 1.0, 90.0, 5),
        (6, 2, 3.0, 3.0, 59.5, 5), (7, 2, 3.0, 3.0, 60.0, 5), (8, 2, 3.0, 3.0, 119.0, 5), (9, 2, 3.0, 3.0, 121.0, 5),
        *[(10, 3, 7.0, -180.0, 60.0, 5)] * 9,
    ]
    rows = [(i, track, lat, lon, start + dt.timedelta(seconds=s), start + dt.timedelta(hours=hours)) for i, track, lat, lon, s, hours in rows]
    fixes = spark.createDataFrame(rows, SCHEMA)
    expected = [
        (0, 1, 0, 0.5, False), (1, 0, 0, 0, True), (1, 1, 0, 1, False), (1, 2, 0, 2, True),
        (2, 1, 3, 3, True), (2, 2, 3, 3, False), (3, 1, 7, -180, True),
    ]
    for rows_per_bucket in (1, 8, 1000):
        found = tracks.resample_tracks(fixes, rows_per_bucket=rows_per_bucket).collect()
        assert sorted((r.track_id or 0, (r.minute - start).seconds // 60, round(r.LATITUDE, 6), round(r.LONGITUDE, 6), r.measured) for r in found) == expected
    assert tracks.resample_tracks(fixes.limit(0)).count() == 0
