"""Where tracked objects passed over places on the ground, and where they are heading."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import geo_distance_km
from feedmart.functions.scalar import EARTH_RADIUS_KM
from feedmart.operators import DEFAULT_ROWS_PER_BUCKET, KeyedSequence
from feedmart.plans.tracks import counting_fixes
from feedmart.session import stored

# Places watched by default: name, latitude, longitude.
PLACES = (("a", 0.0, 0.0), ("b", 45.0, 10.0), ("c", -35.0, 150.0))
# Radians by which the Earth turns in a second.
EARTH_TURN = 2 * np.pi / 86_164
# Least seconds in which an object may circle the Earth.
SHORTEST_ORBIT = 3600


def _cell(lat: str, lon: str, edge: float) -> list[Column]:
    """The cube of a grid through the unit sphere that holds a point on the ground."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.floor(c / edge) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def overhead_passes(
    fixes: DataFrame,
    places: Iterable[tuple[str, float, float]] = PLACES,
    radius_km: float = 1000.0,
    gap_seconds: int = 600,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """When each object passed over given places, with start, end and closest approach of every pass.

    A pass is an unbroken run of fixes within ``radius_km`` of the place, each at
    most ``gap_seconds`` after the one before. Fixes meet only the places near
    them, by cubes of a grid that are as wide as the radius.
    """
    edge = 1.0001 * 2 * np.sin(min(radius_km / EARTH_RADIUS_KM, np.pi) / 2)
    table = pa.table(dict(zip(("place", "place_lat", "place_lon"), map(list, zip(*places)))))
    around = F.explode(F.array(*[F.array(*[F.lit(i // 3**k % 3 - 1) for k in range(3)]) for i in range(27)]))
    near = fixes.sparkSession.createDataFrame(table).withColumn("around", around)
    cell = [(c + F.get("around", F.lit(k))).alias(f"cell{k}") for k, c in enumerate(_cell("place_lat", "place_lon", edge))]

    seq = KeyedSequence(fixes, ["track_id"], ["api_timestamp"], rows_per_bucket, group=counting_fixes)
    rows = seq.finish(seq.lag(["latitude", "longitude"], out="before"))
    rows = rows.withColumns({f"cell{k}": c for k, c in enumerate(_cell("latitude", "longitude", edge))})
    rows = rows.join(near.select("place", "place_lat", "place_lon", *cell), ["cell0", "cell1", "cell2"])
    km = geo_distance_km("place_lat", "place_lon", "latitude", "longitude")
    km_before = geo_distance_km("place_lat", "place_lon", "before.latitude", "before.longitude")
    soon = F.unix_micros("api_timestamp") - F.unix_micros("before.api_timestamp") <= gap_seconds * 1_000_000
    goes_on = F.coalesce((km_before <= radius_km) & soon, F.lit(False))
    over = rows.select("place", "track_id", "api_timestamp", km.alias("km"), goes_on.alias("goes_on")).where(F.col("km") <= radius_km)
    over = stored(over, "over-places")

    seq = KeyedSequence(over, ["place", "track_id"], ["api_timestamp"], rows_per_bucket)
    passes = seq.finish(seq.running_max(seq.lag(out="before"), F.when(~F.col("goes_on"), F.col("api_timestamp")), "pass_start"))
    passes = passes.groupBy("place", "track_id", "pass_start").agg(
        F.max("api_timestamp").alias("pass_end"), F.count(F.lit(1)).alias("fixes"), F.min(F.struct("km", "api_timestamp")).alias("closest")
    )
    return passes.select(
        "place", "track_id", "pass_start", "pass_end", "fixes", F.col("closest.km").alias("closest_km"), F.col("closest.api_timestamp").alias("closest_at")
    )


def _on_circle(n: float, a: np.ndarray, b: np.ndarray, t: np.ndarray) -> np.ndarray:
    return np.cos(n * t)[:, None] * a + np.sin(n * t)[:, None] * b


def _upright(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as unit vectors at a right angle."""
    a = a / max(np.linalg.norm(a), 1e-12)
    b = b - (a @ b) * a
    return a, b / max(np.linalg.norm(b), 1e-12)


def fit_circle(t: np.ndarray, points: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Rate and two axes of the even motion around a great circle that best follows most of the points.

    Every rate an object may have is tried on a grid; the best few are refined
    by least squares in which points far off the circle hardly count.
    """

    def error(fit: tuple[float, np.ndarray, np.ndarray]) -> float:
        return float(np.median(np.linalg.norm(points - _on_circle(*fit, t), axis=1)))

    span, tried = max(np.ptp(t), 600.0), []
    for n in np.arange(0.25 / span, 2 * np.pi / SHORTEST_ORBIT + 0.25 / span, 0.25 / span):
        a, b = np.linalg.lstsq(np.stack([np.cos(n * t), np.sin(n * t)], axis=1), points, rcond=None)[0]
        tried.append((n, *_upright(a, b)))
    refined = []
    for n, a, b in sorted(tried, key=error)[:5]:
        for _ in range(25):
            at = _on_circle(n, a, b, t)
            off = points - at
            far = np.linalg.norm(off, axis=1)
            weight = 1 / (1 + (far / max(2 * np.median(far), 1e-5)) ** 2)
            # How points move if the circle turns about each axis, or the object goes faster.
            moves = [np.cross(axis, at) for axis in np.eye(3)] + [t[:, None] * _on_circle(n, b, -a, t)]
            slopes = np.stack([(m * weight[:, None]).ravel() for m in moves], axis=1)
            scale = np.maximum(np.linalg.norm(slopes, axis=0), 1e-12)
            step = np.linalg.lstsq(slopes / scale, (off * weight[:, None]).ravel(), rcond=1e-9)[0] / scale
            a, b = _upright(a + np.cross(step[:3], a), b + np.cross(step[:3], b))
            n += step[3]
        refined.append((n, a, b))
    return min(refined, key=error)


def _forecast(minutes: int, least: int):
    def forecast(fixes: pd.DataFrame) -> pd.DataFrame:
        origin = int(fixes["origin"].iloc[0])
        minute = np.arange(origin // 60_000_000 + 1, origin // 60_000_000 + minutes + 1)
        if fixes["fixes"].sum() < least:
            minute = minute[:0]
        t, later = (fixes["at"].to_numpy() - origin) / 1e6, minute * 60.0 - origin / 1e6
        # Seen from the stars, the ground below an object moves on with the Earth.
        lat, lon = np.radians(fixes["latitude"].to_numpy()), np.radians(fixes["longitude"].to_numpy()) + EARTH_TURN * t
        points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
        x, y, z = (_on_circle(*fit_circle(t, points), later) if len(minute) else np.empty((0, 3))).T
        lon = (np.degrees(np.arctan2(y, x) - EARTH_TURN * later) + 180) % 360 - 180
        track = np.full(len(minute), fixes["track_id"].iloc[0], np.int64)
        return pd.DataFrame({"track_id": track, "at": minute * 60, "LATITUDE": np.degrees(np.arcsin(np.clip(z, -1, 1))), "LONGITUDE": lon})

    return forecast


def forecast_positions(
    fixes: DataFrame, origins: DataFrame | None = None, minutes: int = 90, learn_seconds: int = 7200, least: int = 10, slot_seconds: int = 10
) -> DataFrame:
    """Each object's ground track at every whole minute of the ``minutes`` after its origin.

    ``origins`` gives (track_id, origin); by default the origin lies ``minutes``
    before the object's last fix, so that its later fixes can test the forecast.
    Objects need ``least`` fixes in the ``learn_seconds`` up to the origin. The
    orbit is fitted to the last fix of every ``slot_seconds`` of that time, which
    bounds what one task holds of an object, however often it reports.
    """
    counting = counting_fixes(fixes)
    if origins is None:
        origins = counting.groupBy("track_id").agg((F.unix_micros(F.max("api_timestamp")) - minutes * 60_000_000).alias("origin"))
    else:
        origins = origins.select("track_id", F.unix_micros("origin").alias("origin"))
    at = F.unix_micros("api_timestamp")
    known = counting.join(origins, "track_id").where((at <= F.col("origin")) & (at >= F.col("origin") - learn_seconds * 1_000_000))
    slot = F.floor((F.col("origin") - at) / (slot_seconds * 1_000_000))
    known = known.groupBy("track_id", "origin", slot.alias("slot")).agg(
        F.max(at).alias("at"), F.count(F.lit(1)).alias("fixes"), *[F.max_by(c, "api_timestamp").alias(c) for c in ("latitude", "longitude")]
    )
    found = known.groupBy("track_id").applyInPandas(_forecast(minutes, least), "track_id long, at long, LATITUDE double, LONGITUDE double")
    return found.select("track_id", F.timestamp_seconds("at").alias("minute"), "LATITUDE", "LONGITUDE")
