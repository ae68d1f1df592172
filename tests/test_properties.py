"""Properties: the track mart equals a sequential brute force on random input,
results do not depend on partitioning, and batch plans stay in the JVM."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedmart import runs
from feedmart.plans import tracks
from feedmart.testing import spark_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "fix_id long, track_id long, latitude double, longitude double, api_timestamp timestamp, load_ts timestamp"


def brute_force(rows):
    """The track mart computed fix by fix, straight from its definition."""
    out = []
    by_track = {}
    for r in rows:
        by_track.setdefault(r[1], []).append(r)
    for track, fixes in by_track.items():
        fixes.sort(key=lambda r: (r[5], r[0]))
        for prev, cur in zip(fixes, fixes[1:]):
            if prev[2] is None or prev[3] is None:
                continue
            if cur[2] is None or cur[3] is None:
                km = None
            else:
                p1, p2 = math.radians(prev[2]), math.radians(cur[2])
                h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                    (math.radians(cur[3]) - math.radians(prev[3])) / 2
                ) ** 2
                km = 2 * 6371.01 * math.asin(math.sqrt(min(h, 1.0)))
            hours = (math.floor(cur[5].timestamp()) - math.floor(prev[5].timestamp())) / 3600.0
            speed = km / hours if km is not None and hours > 0 and km / hours > 0 else 27600.0
            out.append((track, cur[0], cur[2], cur[3], cur[5], km, speed))
    return out


coordinate = st.one_of(st.none(), st.floats(-80, 80, allow_nan=False).map(lambda x: round(x, 4)))
fix = st.tuples(
    st.integers(1, 3),  # track
    st.integers(0, 400),  # load offset in tenths of a second, so ties and same-second fixes occur
    coordinate,
    coordinate,
    st.booleans(),  # repeat the row
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fix, min_size=0, max_size=40), st.integers(1, 6))
def test_track_metrics_equals_brute_force(spark, fixes, rows_per_bucket):
    rows = []
    for i, (track, tenths, lat, lon, repeat) in enumerate(fixes):
        row = (i, track, lat, lon, None, T0 + dt.timedelta(milliseconds=100 * tenths))
        rows.append(row)
        if repeat:
            rows.append(row)
    df = spark.createDataFrame(rows, SCHEMA)
    got = tracks.track_metrics(df, rows_per_bucket=rows_per_bucket).collect()
    import pandas as pd

    got_rows = [
        (r["track_id"], r["fix_id"], r["LATITUDE"], r["LONGITUDE"], pd.Timestamp(r["RETRIEVED_AT"]).tz_localize("UTC"),
         r["DISTANCE_TRAVELED_KM"], r["SPEED_KPH"])
        for r in got
    ]

    def key(r):
        return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r)

    expected = [(a, b, c, d, pd.Timestamp(e), f, g) for a, b, c, d, e, f, g in brute_force(rows)]
    assert sorted(map(key, got_rows)) == sorted(map(key, expected))


def test_result_does_not_depend_on_partitioning(spark, data_root):
    fixes = spark.read.parquet(f"{data_root}/odd/position_fixes.parquet")
    base = spark_rows(tracks.track_metrics(fixes))[0]
    assert spark_rows(tracks.track_metrics(fixes.repartition(7, "fix_id")))[0] == base
    assert spark_rows(tracks.track_sessions(fixes.repartition(3)))[0] == spark_rows(tracks.track_sessions(fixes))[0]


BATCH_JOBS = [
    "track_metrics", "global_track_metrics", "current_position", "track_sessions", "track_gaps",
    "daily_track_summary", "latest_position_per_track", "decode_positions", "decode_media",
    "decode_presence", "decode_people_pages", "quarantine_bad_payloads", "classify_payloads",
    "stage_roster", "roster", "unmatched_presence_names", "presence_stints", "crew_changes",
    "latest_media", "media_latest_versions", "payload_unknown_keys", "people_quality_report",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, data_root, name):
    df = getattr(runs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_track_window_is_keyed_by_object_and_bucket(spark, data_root):
    fixes = spark.read.parquet(f"{data_root}/sf0.001/position_fixes.parquet")

    def plan(df):
        df.count()
        return df._jdf.queryExecution().executedPlan().toString()

    # No object is larger than a bucket: the plain window per object, no carry.
    plain = plan(tracks.track_metrics(fixes))
    assert "hashpartitioning(track_id" in plain and "_seq_bucket" not in plain
    # Objects larger than a bucket: the window is keyed by object and bucket.
    cut = plan(tracks.track_metrics(fixes, rows_per_bucket=100))
    assert "hashpartitioning(track_id" in cut and "_seq_bucket" in cut
