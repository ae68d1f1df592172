"""Forecasts against made-up orbits and held-out fixes; passes when objects are cut into buckets."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from feedmart.functions import geo_distance_km
from feedmart.plans import orbits
from feedmart.plans.tracks import resample_tracks
from feedmart.testing import spark_rows

START = dt.datetime(2024, 1, 1)
FIXES = "fix_id long, track_id long, latitude double, longitude double, api_timestamp timestamp, load_ts timestamp"


def ground_point(seconds, period, tilt, east=1):
    """Below an object that crosses the equator at longitude 0 at the start."""
    along = 2 * math.pi * seconds / period
    x, y, z = math.cos(along), east * math.sin(along) * math.cos(tilt), math.sin(along) * math.sin(tilt)
    lon = math.degrees(math.atan2(y, x)) - 360 * seconds / 86164
    return round(math.degrees(math.asin(z)), 4), round((lon + 180) % 360 - 180, 4)


def off_by_km(forecast, positions):
    seen = positions.select("track_id", "minute", F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    return forecast.join(seen, ["track_id", "minute"]).select("track_id", geo_distance_km("LATITUDE", "LONGITUDE", "lat", "lon").alias("km"))


def test_forecast_follows_made_up_orbits(spark):
    rng = random.Random(3)
    shapes = {1: (5560, 0.9, 1), 2: (6900, 1.7, 1), 3: (40_000, 0.3, -1), 4: (5400, 0.0, 1), 5: (5560, 0.9, 1)}
    rows = []
    for track, shape in shapes.items():
        last = None
        # The last object reports for its first ten minutes, then only at the end.
        for s in [*range(0, 7200, 70), 12_600] if track < 5 else [*range(0, 600, 70), 12_600]:
            # Now and then the source repeats the place before.
            last = last if last and rng.random() < 0.05 else ground_point(s, *shape)
            rows.append((len(rows), track, *last, START + dt.timedelta(seconds=s), START + dt.timedelta(seconds=s + 1)))
    found = orbits.forecast_positions(spark.createDataFrame(rows, FIXES)).collect()
    assert sorted((r.track_id, (r.minute - START).seconds) for r in found) == [(track, 7200 + 60 * m) for track in range(1, 5) for m in range(1, 91)]
    for r in found:
        lat, lon = (math.radians(x) for x in ground_point((r.minute - START).seconds, *shapes[r.track_id]))
        a, b = math.radians(r.LATITUDE), math.radians(r.LONGITUDE)
        assert math.sin(lat) * math.sin(a) + math.cos(lat) * math.cos(a) * math.cos(lon - b) > math.cos(50 / 6371), r


def test_forecast_meets_later_fixes(spark, data_root):
    fixes = spark.read.parquet(f"{data_root}/sf0.01/position_fixes.parquet")
    off = off_by_km(orbits.forecast_positions(fixes), resample_tracks(fixes)).agg(F.count("*"), F.avg((F.col("km") <= 50).cast("int"))).first()
    assert off[0] > 0 and off[1] >= 0.95, off
    # Fixes after a given origin change nothing.
    origins = fixes.groupBy("track_id").agg(F.expr("max(api_timestamp) - interval 3 hours").alias("origin"))
    early = fixes.join(origins, "track_id").where("api_timestamp <= origin").drop("origin")
    assert spark_rows(orbits.forecast_positions(early, origins))[0] == spark_rows(orbits.forecast_positions(fixes, origins))[0]
    assert orbits.forecast_positions(fixes.limit(0)).count() == 0


def test_passes_of_cut_objects(spark, data_root):
    fixes = spark.read.parquet(f"{data_root}/odd/position_fixes.parquet")
    places = [("north", 89.0, 0.0), ("edge", 10.0, 179.9), ("far", -50.0, -120.0)]
    whole = spark_rows(orbits.overhead_passes(fixes, places, radius_km=2500))[0]
    assert whole and whole == spark_rows(orbits.overhead_passes(fixes, places, radius_km=2500, rows_per_bucket=40))[0]


def test_passes_of_odd_fixes(spark, monkeypatch):
    """Copies, a fix loaded again far away, fixes without object, and gaps just short and just too long."""
    rows = [
        (1, 1, 0.0, 0.0, 0, 5), (1, 1, 0.0, 0.0, 0, 5), (2, 1, 0.0, 1.0, 60, 5), (3, 1, 0.0, 50.0, 60, 6),
        (4, 1, 0.0, 2.0, 120, 5), (5, 1, 0.0, 0.0, 180, 5), (6, 1, 0.0, 0.0, 240, 5),
        (7, 2, 0.0, 0.0, 0, 5), (8, 2, 0.0, 0.0, 600, 5), (9, 2, 0.0, 0.0, 1201, 5), (10, 2, None, 0.0, 1202, 5),
        (11, None, 0.0, 1.0, 0, 5), (12, None, 0.0, 1.0, 60, 5),
    ]
    rows = [(i, track, lat, lon, START + dt.timedelta(seconds=s), START + dt.timedelta(hours=hours)) for i, track, lat, lon, s, hours in rows]
    fixes = spark.createDataFrame(rows, FIXES)
    plans = []

    def stored(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, label)

    real = orbits.stored
    monkeypatch.setattr(orbits, "stored", stored)
    for rows_per_bucket in (1000, 1, 3):
        found = orbits.overhead_passes(fixes, rows_per_bucket=rows_per_bucket).collect()
        assert sorted((r.place, r.track_id or 0, *((t - START).seconds for t in (r.pass_start, r.pass_end, r.closest_at)), r.fixes, round(r.closest_km)) for r in found) == [
            ("a", 0, 0, 60, 0, 2, 111), ("a", 1, 0, 0, 0, 1, 0), ("a", 1, 120, 240, 180, 3, 0), ("a", 2, 0, 600, 0, 2, 0), ("a", 2, 1201, 1201, 1201, 1, 0),
        ]
    # Unless an object is cut, its fixes are dealt out once for removing copies and for ordering.
    assert plans[0].count("Exchange hashpartitioning") == 1, plans[0]
    assert orbits.overhead_passes(fixes.limit(0)).count() == 0
