"""What the feeds brought over time: outages against their schedules, and the loads of each fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import json_name_field, normalize_key
from feedmart.operators import KeyedSequence, lag_struct
from feedmart.session import stored
from feedmart.sources.payloads import (
    classify_payloads,
    decode_media,
    decode_people_pages,
    decode_positions,
    decode_presence,
    people_fetch_completeness,
)

HOUR, DAY, WEEK = 3600, 86_400, 604_800
# The epoch was a Thursday; weeks are counted from the Sunday after it.
FIRST_SUNDAY = 3 * DAY


def _schedules(specs: DataFrame) -> DataFrame:
    """Feeds whose schedule is known: every ``period`` seconds from ``origin`` on, ``runs`` runs ``step`` seconds apart."""
    minutes = F.nullif(F.regexp_extract("schedule", r"^\*/([1-9][0-9]?) \* \* \* \*$", 1), F.lit("")).cast("long")
    period = F.when(minutes.isNotNull(), HOUR).when(F.col("schedule") == "@daily", DAY).when(F.col("schedule") == "@weekly", WEEK)
    known = specs.select(
        "feed",
        period.alias("period"),
        F.when(F.col("schedule") == "@weekly", FIRST_SUNDAY).otherwise(0).alias("origin"),
        F.coalesce(minutes * 60, period).alias("step"),
    )
    return known.where("period is not null").withColumn("runs", F.ceil(F.col("period") / F.col("step")))


def _due(slot: Column) -> Column:
    """When the run of a slot is due; slots are numbered from ``origin``."""
    return F.timestamp_seconds(F.col("origin") + F.floor(slot / F.col("runs")) * F.col("period") + F.pmod(slot, "runs") * F.col("step"))


def feed_outages(payloads: DataFrame, specs: DataFrame) -> DataFrame:
    """Runs of scheduled times at which a feed brought no usable response.

    A scheduled run is served by a usable response that lands before the next
    one is due. Counted from the feed's first landed response to its last.
    ``failed_responses`` are those that landed during the outage; with none,
    nothing ran. Responses are reduced to one row per feed and slot before
    slots are put in order, so a window holds at most one row per scheduled run.
    """
    responses = classify_payloads(payloads).groupBy("feed", "fetch_id", "page_no").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("ok").alias("ok")
    )
    since = F.floor(F.unix_micros("fetched_at") / 1e6) - F.col("origin")
    slot = F.floor(since / F.col("period")) * F.col("runs") + F.floor(F.pmod(since, F.col("period")) / F.col("step"))
    timing = ["feed", "period", "origin", "step", "runs"]
    slots = responses.join(F.broadcast(_schedules(specs)), "feed").groupBy(*timing, slot.alias("slot")).agg(
        F.max("ok").alias("served"), F.count_if(~F.col("ok")).alias("failed")
    )
    # The slots just outside the feed's time count as served, so outages at either end are closed too.
    ends = slots.groupBy(*timing).agg((F.min("slot") - 1).alias("a"), (F.max("slot") + 1).alias("b"))
    ends = ends.select(*timing, F.explode(F.array("a", "b")).alias("slot"), F.lit(True).alias("served"), F.lit(0).cast("long").alias("failed"))
    in_order = Window.partitionBy("feed").orderBy("slot")
    runs = slots.union(ends).withColumn("run", F.sum(F.col("served").cast("long")).over(in_order))
    runs = runs.groupBy(*timing, "run").agg(
        F.min("slot").alias("last_served"), F.sum(F.when(~F.col("served"), F.col("failed")).otherwise(0)).alias("failed_responses")
    )
    missed = F.lead("last_served").over(Window.partitionBy("feed").orderBy("last_served")) - F.col("last_served") - 1
    return runs.withColumn("missed_runs", missed).where("missed_runs > 0").select(
        "feed",
        _due(F.col("last_served") + 1).alias("outage_start"),
        _due(F.col("last_served") + F.col("missed_runs") + 1).alias("outage_end"),
        "missed_runs",
        "failed_responses",
    )


def load_history(payloads: DataFrame, specs: DataFrame) -> DataFrame:
    """What each landed fetch did to its raw table, and when the next snapshot replaced it.

    Every fetch counts as loaded by itself when it landed. A fetch that gives no
    row leaves its table unchanged, and ends no other snapshot's time.
    ``complete`` tells whether a paged people fetch finished.
    """
    decoders = {"positions": decode_positions, "media": decode_media, "presence": decode_presence, "people": decode_people_pages}
    written = None
    for feed, decode in decoders.items():
        rows = decode(payloads).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows_written")).withColumn("feed", F.lit(feed))
        written = rows if written is None else written.unionByName(rows)
    complete = people_fetch_completeness(payloads).select("fetch_id", "complete", F.lit("people").alias("feed"))
    fetches = payloads.groupBy("feed", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    fetches = fetches.join(F.broadcast(specs.select("feed", "write_mode")), "feed")
    fetches = fetches.join(written, ["feed", "fetch_id"], "left").join(complete, ["feed", "fetch_id"], "left")
    action = F.when(F.col("rows_written").isNull(), "unchanged").when(F.col("write_mode") == "append", "appended").otherwise("replaced")
    fetches = fetches.withColumn("action", action)
    replaced = fetches.where("action = 'replaced'").select("feed", "fetch_id", "fetched_at")
    following = lag_struct(replaced, ["feed"], ["fetched_at", "fetch_id"], out="before").where("before is not null")
    following = following.select("feed", F.col("before.fetch_id").alias("fetch_id"), F.col("fetched_at").alias("replaced_at"))
    return fetches.join(following, ["feed", "fetch_id"], "left").select(
        "feed", "fetch_id", "fetched_at", "action", F.coalesce("rows_written", F.lit(0)).alias("rows_written"), "complete", "replaced_at"
    )


# What a new version of a person's record must differ in.
_VERSIONED = ["NAME", "STATUS", "AGENCY", "NATIONALITY", "AGE", "BIO", "PROFILE_IMAGE", "WIKI"]


def people_history(payloads: DataFrame) -> DataFrame:
    """Every version of each person's record, with the time from which and until which it held.

    Fetches are taken in order of landing. One that lacks a person, as partial
    fetches do, says nothing about them; one that holds them several times counts
    with its last record. A version lasts over successive equal records, and a
    former value that returns is a version of its own. Each person has one row a
    fetch at most, so their windows stay small.
    """
    record = F.struct(*[json_name_field(c).alias(c) if c in ("STATUS", "AGENCY") else F.col(c) for c in _VERSIONED])
    records = decode_people_pages(payloads, numbered=True).where("ID is not null")
    seen = records.groupBy("ID", "fetch_id").agg(
        F.max("fetched_at").alias("valid_from"), F.max_by(record, F.struct("page_no", "record_no")).alias("record")
    )
    order = Window.partitionBy("ID").orderBy("valid_from", "fetch_id")
    first = F.row_number().over(order) == 1
    versions = seen.withColumn("new", first | ~F.col("record").eqNullSafe(F.lag("record").over(order))).where("new")
    return versions.select(
        "ID", F.col("fetch_id").alias("first_fetch_id"), "record.*", "valid_from", F.lead("valid_from").over(order).alias("valid_to")
    )


def roster_panel_history(payloads: DataFrame) -> DataFrame:
    """Whom the dashboard listed as up after every past rebuild of the roster mart.

    Each presence fetch, failed ones included, rebuilds the mart from the presence
    and people snapshots live by then: the last fetch of either feed that brought
    a row. Every pair of snapshots is joined once, however many rebuilds saw it.
    A name listed on several crafts has the first of them.
    """
    listed = decode_presence(payloads).where("NAME is not null").groupBy("fetch_id", normalize_key("NAME").alias("name_key")).agg(F.min("CRAFT").alias("CRAFT"))
    records = stored(decode_people_pages(payloads).select("fetch_id", "ID", "NAME", json_name_field("AGENCY").alias("agency")), "panel-people")
    brought = decode_presence(payloads).select("fetch_id", F.lit("presence").alias("feed")).union(records.select("fetch_id", F.lit("people")))
    fetches = payloads.where("feed in ('presence', 'people')").groupBy("feed", "fetch_id").agg(F.max("fetched_at").alias("rebuilt_at"))
    fetches = fetches.join(brought.distinct().withColumn("live", F.lit(True)), ["feed", "fetch_id"], "left")
    feeds = {f"{feed}_live": F.max((F.col("feed") == feed) & F.coalesce("live", F.lit(False))) for feed in ("presence", "people")}
    fetches = fetches.groupBy("rebuilt_at", "fetch_id").agg(F.max(F.col("feed") == "presence").alias("rebuilds"), *[c.alias(name) for name, c in feeds.items()])

    seq = KeyedSequence(stored(fetches, "panel-fetches"), [], ["rebuilt_at", "fetch_id"])
    rows = seq.lag(out="before")
    for name in feeds:
        rows = seq.running_max(rows, F.when(F.col(name), F.struct("rebuilt_at", "fetch_id")), f"last_{name}")
    rebuilds = seq.finish(rows).where("rebuilds").select(
        "fetch_id", "rebuilt_at", F.col("last_presence_live.fetch_id").alias("presence_fetch_id"), F.col("last_people_live.fetch_id").alias("people_fetch_id")
    )
    rebuilds = stored(rebuilds, "panel-rebuilds")

    snapshots = ["presence_fetch_id", "people_fetch_id"]
    people = records.where("agency is not null and NAME is not null").select(
        F.col("fetch_id").alias("people_fetch_id"), normalize_key("NAME").alias("name_key"), F.col("ID").alias("ASTRONAUT_ID"), "NAME"
    )
    shown = rebuilds.select(*snapshots).distinct().join(listed.withColumnRenamed("fetch_id", "presence_fetch_id"), "presence_fetch_id")
    shown = shown.join(people.distinct(), ["people_fetch_id", "name_key"])
    return rebuilds.join(shown, snapshots).select("fetch_id", "rebuilt_at", *snapshots, "ASTRONAUT_ID", "NAME", F.col("CRAFT").alias("CURRENT_CRAFT"))
