"""Position log models: staging, the track mart and track reports.

The track mart orders each object's fixes by load time and measures every
leg from the previous fix. Ordering uses :class:`feedmart.operators.KeyedSequence`,
which splits an object with a very large share of the fixes into time buckets,
so no task holds a whole hot object and the single-object form never runs in
one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import (
    DEFAULT_SPEED_KPH,
    EARTH_RADIUS_KM,
    elapsed_hours,
    epoch_seconds,
    format_speed,
    format_time,
    geo_distance_km,
    speed_or_default,
    utc_day,
)
from feedmart.operators import (
    DEFAULT_ROWS_PER_BUCKET,
    KeyedSequence,
    lag_struct,
    latest_per_key,
)
from feedmart.session import stored

TRACK_METRICS_COLUMNS = [
    "track_id",
    "fix_id",
    "LATITUDE",
    "LONGITUDE",
    "RETRIEVED_AT",
    "DISTANCE_TRAVELED_KM",
    "SPEED_KPH",
]
GLOBAL_TRACK_METRICS_COLUMNS = TRACK_METRICS_COLUMNS[1:]


def stage_positions(fixes: DataFrame) -> DataFrame:
    """Staging view of the position log.

    ``RETRIEVED_AT`` is the load time (speeds are measured by load time),
    coordinates are doubles and ``API_TIMESTAMP`` is the source time as a
    zone-less timestamp holding its UTC wall clock. Keys pass through.
    """
    return fixes.select(
        "fix_id",
        "track_id",
        F.col("load_ts").alias("RETRIEVED_AT"),
        F.col("latitude").cast("double").alias("LATITUDE"),
        F.col("longitude").cast("double").alias("LONGITUDE"),
        F.col("api_timestamp").cast("timestamp_ntz").alias("API_TIMESTAMP"),
    )


def legs(
    fixes: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = ("load_ts", "fix_id"),
    time_col: str = "load_ts",
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    radius_km: float = EARTH_RADIUS_KM,
    default_speed: float = DEFAULT_SPEED_KPH,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    keep_prev: bool = False,
) -> DataFrame:
    """Distance and speed from the previous fix, for fixes whose previous fix
    has both coordinates.

    The first fix of a key yields no row, nor does a fix after one with a
    missing coordinate; a fix with its own coordinate missing yields a NULL
    distance and the default speed. Elapsed time counts whole-second
    boundaries of the load time; zero time, zero distance and NULL distance
    all give ``default_speed``. Adds ``DISTANCE_TRAVELED_KM`` and ``SPEED_KPH``
    (and keeps the previous fix as ``_prev`` if ``keep_prev``).
    """
    lagged = lag_struct(
        fixes,
        keys,
        list(order_cols),
        [c for c in (lat_col, lon_col) if c not in order_cols],
        out="_prev",
        rows_per_bucket=rows_per_bucket,
    )
    prev = F.col("_prev")
    km = geo_distance_km(prev[lat_col], prev[lon_col], F.col(lat_col), F.col(lon_col), radius_km)
    hours = elapsed_hours(prev[time_col], F.col(time_col))
    return (
        lagged.where(prev[lat_col].isNotNull() & prev[lon_col].isNotNull())
        .withColumn("DISTANCE_TRAVELED_KM", km)
        .withColumn("SPEED_KPH", speed_or_default(F.col("DISTANCE_TRAVELED_KM"), hours, default_speed))
        .drop(*([] if keep_prev else ["_prev"]))
    )


def track_metrics(
    fixes: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, keep_prev: bool = False, **kw
) -> DataFrame:
    """The track mart: one row per measured leg of each object, by load time.

    Fixes are ordered by ``load_ts`` then ``fix_id`` within ``track_id``;
    repeated rows are separate, adjacent fixes. ``keep_prev`` also returns the
    previous fix as ``_prev``, which orders legs that share a fix.
    """
    staged = fixes.select("track_id", "fix_id", "load_ts", "latitude", "longitude")
    extra = ["_prev"] if keep_prev else []
    return legs(staged, ["track_id"], rows_per_bucket=rows_per_bucket, keep_prev=keep_prev, **kw).select(
        "track_id",
        "fix_id",
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        F.col("load_ts").alias("RETRIEVED_AT"),
        "DISTANCE_TRAVELED_KM",
        "SPEED_KPH",
        *extra,
    )


def global_track_metrics(
    fixes: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, keep_prev: bool = False, **kw
) -> DataFrame:
    """The single-object track mart: the whole log read as one sequence.

    Same measure as :func:`track_metrics`, ignoring ``track_id``. The sequence
    is cut into time buckets of bounded size instead of one global window.
    """
    staged = fixes.select("fix_id", "load_ts", "latitude", "longitude")
    extra = ["_prev"] if keep_prev else []
    return legs(staged, [], rows_per_bucket=rows_per_bucket, keep_prev=keep_prev, **kw).select(
        "fix_id",
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        F.col("load_ts").alias("RETRIEVED_AT"),
        "DISTANCE_TRAVELED_KM",
        "SPEED_KPH",
        *extra,
    )


def log_track_metrics(log: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Track mart over the raw position log a feed appends to (one object).

    The log carries only ``LATITUDE, LONGITUDE, API_TIMESTAMP, LOAD_TS``; fixes
    are ordered by load time, then source time. Output columns are
    ``LATITUDE, LONGITUDE, RETRIEVED_AT, DISTANCE_TRAVELED_KM, SPEED_KPH``.
    """
    staged = log.select(
        F.col("LOAD_TS").alias("load_ts"),
        F.col("API_TIMESTAMP").alias("api_timestamp"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
    )
    return legs(
        staged, [], order_cols=("load_ts", "api_timestamp", "latitude", "longitude"),
        rows_per_bucket=rows_per_bucket,
    ).select(
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        F.col("load_ts").alias("RETRIEVED_AT"),
        "DISTANCE_TRAVELED_KM",
        "SPEED_KPH",
    )


def with_position_labels(df: DataFrame) -> DataFrame:
    """Add ``TIME_LABEL`` (``HH:mm:ss UTC``) and ``SPEED_LABEL`` (``5,004 km/h``)."""
    return df.withColumn("TIME_LABEL", format_time("RETRIEVED_AT")).withColumn(
        "SPEED_LABEL", format_speed("SPEED_KPH")
    )


def _newest_leg_order(prev_available: bool) -> list:
    order = [F.col("RETRIEVED_AT").desc(), F.col("fix_id").desc()]
    # A repeated fix gives two legs with the same time and fix id; the later one
    # in sequence (whose previous fix is the copy, at no distance) is the newest.
    if prev_available:
        return order + [F.col("_prev.load_ts").desc(), F.col("_prev.fix_id").desc()]
    return order + [F.col("DISTANCE_TRAVELED_KM").asc()]


def current_position(metrics: DataFrame) -> DataFrame:
    """Newest measured leg of each object, with display labels.

    The row with the greatest ``RETRIEVED_AT`` per track, ties broken by the
    greatest ``fix_id``, then by sequence when ``metrics`` carries ``_prev``
    (see :func:`track_metrics`); a track with zero or one fix has no row.
    """
    newest = latest_per_key(
        metrics.where(F.col("RETRIEVED_AT").isNotNull()),
        ["track_id"],
        _newest_leg_order("_prev" in metrics.columns),
    )
    return with_position_labels(newest).select(*TRACK_METRICS_COLUMNS, "TIME_LABEL", "SPEED_LABEL")


def current_position_global(metrics: DataFrame) -> DataFrame:
    """The one newest leg of the single-object track, with labels; empty if none.

    A global top-1 (``TakeOrderedAndProject``): each partition keeps its own
    best row, so only one row per partition reaches the final step.
    """
    newest = (
        metrics.where(F.col("RETRIEVED_AT").isNotNull())
        .orderBy(*_newest_leg_order("_prev" in metrics.columns))
        .limit(1)
    )
    return with_position_labels(newest).select(*GLOBAL_TRACK_METRICS_COLUMNS, "TIME_LABEL", "SPEED_LABEL")


def last_stretch(fixes: DataFrame, by_track: bool = True) -> DataFrame:
    """The end of each object's track that its current position depends on.

    The newest leg starts at a located fix that has a successor. A located fix
    older than the newest fix has one, so nothing before the last such load time
    matters. Both times come from aggregates; the fixes are not moved while the
    table of these times is small enough to broadcast. With ``by_track`` unset,
    all fixes are read as one track.
    """
    key = "track_id" if by_track else "_all"
    rows = fixes.select("track_id", "fix_id", "load_ts", "latitude", "longitude", F.lit(0).alias("_all"))
    newest = stored(rows.groupBy(key).agg(F.max("load_ts").alias("_newest")), "newest")
    older = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("load_ts") < F.col("_newest"))
    start = F.coalesce(F.max(F.when(older, F.col("load_ts"))), F.max("_newest"))
    starts = stored(rows.join(newest, key).groupBy(key).agg(start.alias("_start")), "starts")
    return rows.join(starts, key).where(F.col("load_ts") >= F.col("_start")).drop("_start", "_all")


def latest_position_per_track(fixes: DataFrame) -> DataFrame:
    """Newest raw fix of every object, whatever its coordinates (live map)."""
    return latest_per_key(
        fixes, ["track_id"], [F.col("load_ts").desc(), F.col("fix_id").desc()]
    ).select("track_id", "fix_id", "latitude", "longitude", "api_timestamp", "load_ts")


def daily_track_summary(metrics: DataFrame) -> DataFrame:
    """Per object and UTC day of the leg: legs, distance and speed statistics."""
    return metrics.groupBy("track_id", utc_day("RETRIEVED_AT").alias("day")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum("DISTANCE_TRAVELED_KM"), F.lit(0.0)).alias("distance_km"),
        F.max("SPEED_KPH").alias("max_speed_kph"),
        F.avg("SPEED_KPH").alias("mean_speed_kph"),
    )


def approx_speed_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile speed of each object.

    ``percentile_approx`` returns observed speeds with rank error at most
    ``1 / accuracy`` of the track's legs, and merges partial sketches, so a
    hot object is summarised before the shuffle.
    """
    q = F.percentile_approx("SPEED_KPH", [0.5, 0.95, 0.99], accuracy)
    return (
        metrics.groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("legs"), q.alias("_q"))
        .select(
            "track_id",
            "legs",
            F.col("_q")[0].alias("p50_kph"),
            F.col("_q")[1].alias("p95_kph"),
            F.col("_q")[2].alias("p99_kph"),
        )
    )


def track_gaps(fixes: DataFrame, gap_seconds: int = 600, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Reception gaps: consecutive fixes of an object loaded more than
    ``gap_seconds`` apart (whole-second load times)."""
    lagged = lag_struct(
        fixes.select("track_id", "fix_id", "load_ts"),
        ["track_id"],
        ["load_ts", "fix_id"],
        out="_prev",
        rows_per_bucket=rows_per_bucket,
    )
    gap = epoch_seconds("load_ts") - epoch_seconds(F.col("_prev.load_ts"))
    return lagged.where(F.col("_prev").isNotNull() & (gap > gap_seconds)).select(
        "track_id",
        F.col("_prev.load_ts").alias("gap_start"),
        F.col("load_ts").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
    )


def assign_sessions(
    fixes: DataFrame,
    gap_seconds: int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``is_start`` and ``session_start`` to each fix.

    A fix starts a session when it is its object's first or is loaded more
    than ``gap_seconds`` (exact microseconds) after the previous fix; other
    fixes take the latest start before them, a running maximum (carried
    across buckets when an object is cut).
    """
    seq = KeyedSequence(fixes, ["track_id"], ["load_ts", "fix_id"], rows_per_bucket)
    lagged = seq.lag(out="_prev")
    gap = F.unix_micros("load_ts") - F.unix_micros(F.col("_prev.load_ts"))
    marked = lagged.withColumn(
        "is_start", F.col("_prev").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    ).drop("_prev")
    assigned = seq.running_max(marked, F.when(F.col("is_start"), F.col("load_ts")), "session_start")
    return seq.finish(assigned)


def track_sessions(
    fixes: DataFrame, gap_seconds: int = 1800, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Observation sessions of each object, split at gaps over ``gap_seconds``.

    Sessions are aggregated with partial aggregation after
    :func:`assign_sessions`, so even one endless session of a hot object is
    combined before the shuffle.
    """
    assigned = assign_sessions(fixes.select("track_id", "fix_id", "load_ts"), gap_seconds, rows_per_bucket)
    return assigned.groupBy("track_id", "session_start").agg(
        F.max("load_ts").alias("session_end"), F.count(F.lit(1)).alias("fixes")
    )


def ground_cell_counts(fixes: DataFrame) -> DataFrame:
    """Fixes and distinct objects per UTC day and one-degree cell."""
    located = fixes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(
        utc_day("load_ts").alias("day"),
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("fixes"), F.countDistinct("track_id").alias("tracks"))


def approx_daily_distinct_tracks(fixes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Fixes per UTC day (exact) and distinct objects (HyperLogLog++, ``rsd``)."""
    return fixes.groupBy(utc_day("load_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.approx_count_distinct("track_id", rsd).alias("tracks"),
    )


def approx_load_latency_quantiles(fixes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC load day: delay from source time to load, median, 99th, maximum."""
    latency = (F.unix_micros("load_ts") - F.unix_micros("api_timestamp")) / F.lit(1e6)
    q = F.percentile_approx("_lat", [0.5, 0.99], accuracy)
    return (
        fixes.where(F.col("api_timestamp").isNotNull())
        .select(utc_day("load_ts").alias("day"), latency.alias("_lat"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"), F.max("_lat").alias("max_s"))
        .select("day", "row_count", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p99_s"), "max_s")
    )


def position_log_quality(fixes: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Daily quality counts of the position log.

    Repeated rows are counted per ``fix_id`` after a first partial aggregation
    on ``(day, fix_id)``; copies of a fix share its load time, hence its day.
    """
    late = (F.unix_micros("load_ts") - F.unix_micros("api_timestamp")) > F.lit(late_after_seconds * 1_000_000)
    per_fix = fixes.groupBy(utc_day("load_ts").alias("day"), "fix_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), 1)).alias("_nc"),
        F.count(F.when(F.col("api_timestamp").isNull(), 1)).alias("_ns"),
        F.count(F.when(late, 1)).alias("_late"),
    )
    return per_fix.groupBy("day").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum("_nc").alias("null_coordinate_rows"),
        F.sum("_ns").alias("null_source_time_rows"),
        F.sum("_late").alias("late_rows"),
    )


def counting_fixes(fixes: DataFrame) -> DataFrame:
    """(track_id, api_timestamp, latitude, longitude): one valid position per object and source time, the last loaded."""
    valid = fixes.where("api_timestamp is not null and latitude between -90 and 90 and longitude between -180 and 180")
    last = valid.groupBy("track_id", "api_timestamp").agg(F.max(F.struct("load_ts", "fix_id", "latitude", "longitude")).alias("last"))
    return last.select("track_id", "api_timestamp", "last.latitude", "last.longitude")


def resample_tracks(fixes: DataFrame, gap_seconds: int = 600, step_seconds: int = 60, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each object's position at every whole minute of source time, to replay tracks or join them with other data.

    A minute with a fix of its own has that position (``measured``). Between two
    successive fixes at most ``gap_seconds`` apart, the position moves evenly along
    the great circle; longer gaps stay empty.
    """
    seq = KeyedSequence(fixes, ["track_id"], ["api_timestamp"], rows_per_bucket, group=counting_fixes)
    rows = seq.finish(seq.lag(["latitude", "longitude"], out="a"))
    this, before = epoch_seconds("api_timestamp"), epoch_seconds("a.api_timestamp")
    measured = F.unix_micros("api_timestamp") % (step_seconds * 1_000_000) == 0
    near = F.unix_micros("api_timestamp") - F.unix_micros("a.api_timestamp") <= gap_seconds * 1_000_000
    # The minutes since the fix before, if it is near, up to the fix's own minute, if it has one.
    first = F.when(near, (F.floor(before / step_seconds) + 1) * step_seconds).otherwise(this)
    last = F.when(measured, this).otherwise((F.ceil(this / step_seconds) - 1) * step_seconds)
    minutes = rows.where(first <= last).select("*", F.explode(F.sequence(first, last, F.lit(step_seconds).cast("long"))).alias("at"))

    def point(lat: str, lon: str) -> list[Column]:
        lat, lon = F.radians(lat), F.radians(lon)
        return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]

    # Unit vectors to both fixes, and the angle between them.
    a, b = point("a.latitude", "a.longitude"), point("latitude", "longitude")
    minutes = minutes.select(
        "track_id", "at", "latitude", "longitude", (F.col("at") == this).alias("measured"),
        ((F.col("at") - before) / (this - before)).alias("f"), F.array(*a).alias("p"), F.array(*b).alias("q"),
    )
    p, q, f, angle = (F.col(c) for c in ("p", "q", "f", "angle"))
    cross = [p[i] * q[j] - p[j] * q[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    minutes = minutes.withColumn("angle", F.atan2(F.sqrt(sum(c * c for c in cross)), sum(p[i] * q[i] for i in range(3))))
    # At no distance the two shares are those of a straight line.
    share = [F.when(F.sin(angle) > 1e-12, F.sin(part * angle) / F.sin(angle)).otherwise(part) for part in (1 - f, f)]
    minutes = minutes.withColumns({c: share[0] * p[i] + share[1] * q[i] for i, c in enumerate("xyz")})
    x, y, z = (F.col(c) for c in "xyz")
    lat = F.when(F.col("measured"), F.col("latitude")).otherwise(F.degrees(F.atan2(z, F.sqrt(x * x + y * y))))
    lon = F.when(F.col("measured"), F.col("longitude")).otherwise(F.degrees(F.atan2(y, x)))
    return minutes.select(
        "track_id",
        F.timestamp_seconds("at").alias("minute"),
        lat.alias("LATITUDE"),
        F.when(lon >= 180, lon - 360).otherwise(lon).alias("LONGITUDE"),
        "measured",
    )


def delivery_states(deliveries: DataFrame, known: DataFrame | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Newest load time of each object at every instant of delivery, and before it (``state_ts``).

    ``known`` holds what :func:`last_delivery_states` kept of earlier deliveries.
    """
    instants = deliveries.select("track_id", "delivered_at", F.col("load_ts").alias("newest"))
    if known is not None:
        instants = instants.unionByName(known)
    instants = instants.groupBy("track_id", "delivered_at").agg(F.max("newest").alias("newest"))
    seq = KeyedSequence(instants, ["track_id"], ["delivered_at"], rows_per_bucket)
    return seq.finish(seq.running_max(seq.lag(["newest"], out="_prev"), F.col("_prev.newest"), "state_ts")).drop("_prev")


def last_delivery_states(states: DataFrame) -> DataFrame:
    """What later deliveries must know of each object: two rows ``track_id, delivered_at, newest``.

    One stands for its last instant, which may have more deliveries to come, and
    one for all instants before it.
    """
    last = states.groupBy("track_id").agg(F.max_by(F.struct("delivered_at", "newest", "state_ts"), "delivered_at").alias("r"))
    earlier = F.struct((F.col("r.delivered_at") - F.expr("INTERVAL 0.000001 SECOND")).alias("delivered_at"), F.col("r.state_ts").alias("newest"))
    latest = F.struct("r.delivered_at", F.greatest("r.newest", "r.state_ts").alias("newest"))
    return last.select("track_id", F.inline(F.array(earlier, latest))).where("newest is not null")


def late_fixes(deliveries: DataFrame, lateness_seconds: int = 600, states: DataFrame | None = None) -> DataFrame:
    """Delivered fixes that their object's state had already moved past.

    ``state_ts`` is the newest load time among the object's fixes delivered
    before this one; fixes delivered at one instant never make each other late.
    A fix is late when ``state_ts`` is more than ``lateness_seconds`` after its
    load time, by ``delay_seconds``. Repeated rows are judged alike and all kept.
    ``states`` are the deliveries' own :func:`delivery_states`, if at hand.
    """
    states = delivery_states(deliveries) if states is None else states
    behind = F.unix_micros("state_ts") - F.unix_micros("load_ts")
    judged = deliveries.join(states.select("track_id", "delivered_at", "state_ts"), ["track_id", "delivered_at"])
    return judged.where(behind > lateness_seconds * 1_000_000).select(
        *deliveries.columns, "state_ts", (behind / F.lit(1e6)).alias("delay_seconds")
    )
