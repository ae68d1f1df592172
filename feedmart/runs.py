"""Entry points: read the named tables from a folder and run one job.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (``position_fixes``, ``payloads``, ``people``,
``presence``, ``media``, ``feed_specs``), and returns the job's result as a
DataFrame. Jobs that store tables write below a fresh folder under
``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from feedmart import session
from feedmart.plans import feeds as feed_jobs
from feedmart.plans import history
from feedmart.plans import marts as mart_jobs
from feedmart.plans import media as media_models
from feedmart.plans import orbits, payload_reports, position_jobs
from feedmart.plans import presence as presence_reports
from feedmart.plans import roster as roster_models
from feedmart.plans import tracks
from feedmart.sinks import Warehouse
from feedmart.sources import payloads as decoders
from feedmart.sources.tables import read_table
from feedmart import streaming


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, folder, name)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, session.new_work_dir(spark, label))


# Landed responses ---------------------------------------------------------

def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return decoders.classify_payloads(_t(spark, folder, "payloads")).select(
        "fetch_id", "page_no", "feed", "status", "fetched_at", "ok"
    )


def decode_positions(spark: SparkSession, folder: str) -> DataFrame:
    return decoders.decode_positions(_t(spark, folder, "payloads"))


def decode_media(spark: SparkSession, folder: str) -> DataFrame:
    return decoders.decode_media(_t(spark, folder, "payloads"))


def decode_presence(spark: SparkSession, folder: str) -> DataFrame:
    return decoders.decode_presence(_t(spark, folder, "payloads"))


def decode_people_pages(spark: SparkSession, folder: str) -> DataFrame:
    return decoders.decode_people_pages(_t(spark, folder, "payloads"))


def people_fetch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return decoders.people_fetch_completeness(_t(spark, folder, "payloads")).select(
        "fetch_id", "fetched_at", "pages_landed", "pages_read", "records", "complete"
    )


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return payload_reports.quarantine_bad_payloads(_t(spark, folder, "payloads"))


def payload_feed_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return payload_reports.payload_feed_daily_counts(_t(spark, folder, "payloads"))


def payload_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    return payload_reports.payload_unknown_keys(_t(spark, folder, "payloads"))


# Loads ----------------------------------------------------------------------

def _ingest(spark: SparkSession, folder: str, feed: str):
    wh = _warehouse(spark, f"ingest-{feed}")
    specs, payloads = _t(spark, folder, "feed_specs"), _t(spark, folder, "payloads")
    result = feed_jobs.ingest(spark, wh, specs, payloads, feed)
    return wh, result


def ingest_position_payloads(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _ingest(spark, folder, "positions")
    return mart_jobs.raw_position_log(wh).read()


def ingest_media_payloads(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _ingest(spark, folder, "media")
    return mart_jobs.raw_snapshot(wh, "media").read()


def ingest_presence_payloads(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _ingest(spark, folder, "presence")
    return mart_jobs.raw_snapshot(wh, "presence").read()


def ingest_people_pages(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _ingest(spark, folder, "people")
    return mart_jobs.raw_snapshot(wh, "people").read()


def refresh_feeds(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "refresh")
    return feed_jobs.refresh_feeds(spark, wh, _t(spark, folder, "feed_specs"), _t(spark, folder, "payloads"))


def custom_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "custom-feed")
    feed = feed_jobs.headcount_feed(_t(spark, folder, "feed_specs"))
    feed_jobs.load_feed(spark, wh, feed, _t(spark, folder, "payloads"))
    return wh.log(feed.raw_table, feed.schema, day_of="LOAD_TS").read()


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "marts")
    return mart_jobs.build_marts(
        spark,
        wh,
        _t(spark, folder, "position_fixes"),
        _t(spark, folder, "media"),
        _t(spark, folder, "people"),
        _t(spark, folder, "presence"),
    )


def serve_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three marts, then answer every panel of the dashboard from them."""
    return mart_jobs.dashboard(track_metrics(spark, folder), latest_media(spark, folder), roster(spark, folder))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    return history.feed_outages(_t(spark, folder, "payloads"), _t(spark, folder, "feed_specs"))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "load_history", history.load_history(_t(spark, folder, "payloads"), _t(spark, folder, "feed_specs")))


def people_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "people_history", history.people_history(_t(spark, folder, "payloads")))


def roster_panel_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "roster_panel_history", history.roster_panel_history(_t(spark, folder, "payloads")))


def compact_position_log(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "compact")
    return position_jobs.compact_position_log(wh, _t(spark, folder, "position_fixes"))


# Positions --------------------------------------------------------------------

def stage_positions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.stage_positions(_t(spark, folder, "position_fixes"))


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Store a mart in place of its previous version and read it back."""
    wh = _warehouse(spark, name.replace("_", "-"))
    mart_jobs.store_mart(wh, name, df)
    return wh.scan("marts", name)


def track_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "track_metrics", tracks.track_metrics(_t(spark, folder, "position_fixes")))


def global_track_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.global_track_metrics(_t(spark, folder, "position_fixes"))


def current_position(spark: SparkSession, folder: str) -> DataFrame:
    last = tracks.last_stretch(_t(spark, folder, "position_fixes"))
    return tracks.current_position(tracks.track_metrics(last, keep_prev=True))


def current_position_global(spark: SparkSession, folder: str) -> DataFrame:
    last = tracks.last_stretch(_t(spark, folder, "position_fixes"), by_track=False)
    return tracks.current_position_global(tracks.global_track_metrics(last, keep_prev=True))


def latest_position_per_track(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.latest_position_per_track(_t(spark, folder, "position_fixes"))


def daily_track_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.daily_track_summary(tracks.track_metrics(_t(spark, folder, "position_fixes")))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.approx_speed_quantiles(tracks.track_metrics(_t(spark, folder, "position_fixes")))


def track_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_gaps(_t(spark, folder, "position_fixes"))


def track_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_sessions(_t(spark, folder, "position_fixes"))


def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.resample_tracks(_t(spark, folder, "position_fixes"))


def overhead_passes(spark: SparkSession, folder: str) -> DataFrame:
    return orbits.overhead_passes(_t(spark, folder, "position_fixes"))


def forecast_positions(spark: SparkSession, folder: str) -> DataFrame:
    return orbits.forecast_positions(_t(spark, folder, "position_fixes"))


def ground_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.ground_cell_counts(_t(spark, folder, "position_fixes"))


def approx_daily_distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.approx_daily_distinct_tracks(_t(spark, folder, "position_fixes"))


def approx_load_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.approx_load_latency_quantiles(_t(spark, folder, "position_fixes"))


def position_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.position_log_quality(_t(spark, folder, "position_fixes"))


# Media ------------------------------------------------------------------------

def stage_media(spark: SparkSession, folder: str) -> DataFrame:
    return mart_jobs.publish_view(media_models.stage_media(_t(spark, folder, "media")), "stage_media")


def latest_media(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "latest_media", media_models.latest_media(stage_media(spark, folder)))


def media_of_the_day(spark: SparkSession, folder: str) -> DataFrame:
    return media_models.media_of_the_day(media_models.latest_media(stage_media(spark, folder)))


def media_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    return media_models.media_latest_versions(_t(spark, folder, "media"))


# Roster and presence ------------------------------------------------------------

def stage_roster(spark: SparkSession, folder: str) -> DataFrame:
    staged = roster_models.stage_roster(_t(spark, folder, "people"), _t(spark, folder, "presence"))
    return mart_jobs.publish_view(staged, "stage_roster")


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, "roster", roster_models.roster(stage_roster(spark, folder)))


def _roster_view(spark: SparkSession, folder: str) -> DataFrame:
    """The roster as its mart holds it, for views that need not store it."""
    return roster_models.roster(stage_roster(spark, folder))


def roster_from_latest_load(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.roster_from_latest_load(_t(spark, folder, "people"), _t(spark, folder, "presence"))


def roster_page(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.roster_page(_roster_view(spark, folder))


def roster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.roster_summary(_roster_view(spark, folder))


def roster_cards(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.roster_cards(_roster_view(spark, folder))


def roster_agency_counts(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.roster_agency_counts(_roster_view(spark, folder))


def unmatched_presence_names(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.unmatched_presence_names(_t(spark, folder, "people"), _t(spark, folder, "presence"))


def ambiguous_roster_names(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.ambiguous_roster_names(_t(spark, folder, "people"))


def presence_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.presence_match_rate(_t(spark, folder, "people"), _t(spark, folder, "presence"))


def near_miss_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.near_miss_name_matches(_t(spark, folder, "people"), _t(spark, folder, "presence"))


def people_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return roster_models.people_quality_report(_t(spark, folder, "people"))


def craft_crew_counts(spark: SparkSession, folder: str) -> DataFrame:
    return presence_reports.craft_crew_counts(_t(spark, folder, "presence"))


def presence_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return presence_reports.presence_daily_counts(_t(spark, folder, "presence"))


def crew_changes(spark: SparkSession, folder: str) -> DataFrame:
    return presence_reports.crew_changes(_t(spark, folder, "presence"))


def presence_stints(spark: SparkSession, folder: str) -> DataFrame:
    return presence_reports.presence_stints(_t(spark, folder, "presence"))


# Streams --------------------------------------------------------------------------



def _stream_path(folder: str, table: str) -> str:
    """A pattern that names the table alone: a stream then takes one file and a
    folder of part files alike."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def _drain(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_append_positions(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    wh = _warehouse(spark, "stream-append")
    src = streaming.payload_stream(spark, _stream_path(folder, "payloads"))
    log = wh.path("raw", "position_log_stream")
    _drain(streaming.stream_append_positions(src, log, wh.path("_checkpoints", "append"), wh.path("quarantine")))
    return streaming.jobs.read_position_log(spark, log)


def stream_snapshot_feeds(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    wh = _warehouse(spark, "stream-snapshots")
    src = streaming.payload_stream(spark, _stream_path(folder, "payloads"))
    _drain([streaming.stream_snapshot_feeds(src, wh, wh.path("_checkpoints", "snapshots"))])
    return streaming.jobs.snapshot_fetches(spark, wh)


def stream_latest_position(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    wh = _warehouse(spark, "stream-latest")
    src = streaming.fixes_stream(spark, _stream_path(folder, "position_fixes"))
    _drain([streaming.stream_latest_position(src, wh, wh.path("_checkpoints", "latest"))])
    return wh.snapshot("marts", "latest_position").read()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    wh = _warehouse(spark, "stream-health")
    src = streaming.payload_stream(spark, _stream_path(folder, "payloads"))
    _drain([streaming.stream_feed_health(src, wh, wh.path("_checkpoints", "health"))])
    return wh.snapshot("marts", "feed_health").read()


def stream_track_metrics(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    wh = _warehouse(spark, "stream-tracks")
    src = streaming.fixes_stream(spark, _stream_path(folder, "position_fixes"))
    checkpoint = wh.path("_checkpoints", "tracks")
    _drain([streaming.stream_track_metrics(src, wh, checkpoint)])
    return streaming.streamed_track_metrics(spark, wh, checkpoint)


def stream_track_sessions(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    wh = _warehouse(spark, "stream-sessions")
    src = streaming.fixes_stream(spark, _stream_path(folder, "position_fixes"))
    checkpoint = wh.path("_checkpoints", "sessions")
    _drain([streaming.stream_track_sessions(src, wh, checkpoint)])
    return streaming.closed_sessions(spark, wh).unionByName(streaming.open_sessions(spark, checkpoint))


def _stream_late_fixes(spark: SparkSession, folder: str) -> Warehouse:
    session.prepare(spark)
    wh = _warehouse(spark, "deliveries")
    src = streaming.deliveries_stream(spark, _stream_path(folder, "fix_deliveries"))
    _drain([streaming.stream_late_fixes(src, wh, wh.path("_checkpoints", "late-fixes"))])
    return wh


def track_late_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.stored_late_fixes(spark, _stream_late_fixes(spark, folder)).read()


def stream_crew_changes(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    wh = _warehouse(spark, "crew-changes")
    src = streaming.presence_stream(spark, _stream_path(folder, "presence"))
    _drain([streaming.stream_crew_changes(src, wh, wh.path("_checkpoints", "crew-changes"))])
    return streaming.streamed_crew_changes(wh)


def replay_late_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the track mart from the fixes that came in time, then fold the late ones in."""
    wh = _stream_late_fixes(spark, folder)
    src = streaming.deliveries_stream(spark, _stream_path(folder, "fix_deliveries"))
    _drain([streaming.stream_deliveries(src, wh, wh.path("_checkpoints", "deliveries"))])
    landed = streaming.landed_deliveries(spark, wh)
    late = streaming.stored_late_fixes(spark, wh).read()
    in_time = landed.join(late.select("track_id", "fix_id").distinct(), ["track_id", "fix_id"], "left_anti")
    mart_jobs.store_mart(wh, "track_metrics", tracks.track_metrics(in_time))
    position_jobs.replay_late_fixes(wh, landed, late)
    return wh.scan("marts", "track_metrics")
