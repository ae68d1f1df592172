"""Feeds and the jobs that load them: decode, load the raw table, rebuild marts.

A :class:`Feed` bundles what one source needs: its decoder (landed responses
to records), its raw table and schema, its write mode, the columns parsed to
timestamps and the marts rebuilt after a load. The four built-in feeds come
from the ``feed_specs`` configuration table; a user adds a feed by building a
:class:`Feed` with their own decoder and calling :func:`load_feed`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.plans.load import apply_timestamp_specs, conform_to_schema, stamp_load_ts, uppercase_columns
from feedmart.plans.marts import rebuild_marts
from feedmart.plans.payload_reports import failed_responses, quarantine_bad_payloads, unpaged_quarantine
from feedmart.schemas import MEDIA, PEOPLE, POSITION_LOG, PRESENCE
from feedmart.sinks import Warehouse
from feedmart.sources.payloads import (
    PARSED,
    decode_media,
    evaluate_once,
    decode_people_pages,
    decode_positions,
    decode_presence,
    parse_bodies,
    people_pages,
    presence_list,
)

QUARANTINE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """One source: how to decode its responses and where and how to load them.

    ``decode`` maps landed responses to records that keep ``fetch_id`` and
    ``fetched_at``; record columns are fitted to ``schema`` by name.
    """

    name: str
    raw_table: str
    schema: T.StructType
    decode: Callable[[DataFrame], DataFrame]
    write_mode: str = "replace"
    timestamp_cols: tuple[tuple[str, str | None], ...] = ()
    marts: tuple[str, ...] = ()
    paged: bool = False
    description: str = ""

    def __post_init__(self):
        if self.write_mode not in ("append", "replace"):
            raise ValueError(f"write_mode must be 'append' or 'replace', not {self.write_mode!r}")


@dataclass(frozen=True)
class LoadResult:
    feed: str
    raw_table: str
    action: str
    rows_written: int
    marts_rebuilt: tuple[str, ...]
    complete: bool


# Decoders and raw schemas of the built-in feeds, by feed name.
BUILTIN = {
    "positions": (decode_positions, POSITION_LOG, "Object positions, one fix per call"),
    "media": (decode_media, MEDIA, "Daily media item"),
    "presence": (decode_presence, PRESENCE, "Who is up now, per craft"),
    "people": (decode_people_pages, PEOPLE, "Paged people roster"),
}


def feeds_from_specs(specs: DataFrame) -> list[Feed]:
    """Build the configured feeds from a ``feed_specs`` table (a few rows)."""
    feeds = []
    for row in specs.collect():
        decode, schema, text = BUILTIN[row["feed"]]
        feeds.append(
            Feed(
                name=row["feed"],
                raw_table=row["raw_table"],
                schema=schema,
                decode=decode,
                write_mode=row["write_mode"],
                timestamp_cols=tuple((t["name"], t["unit"]) for t in (row["timestamp_cols"] or [])),
                marts=tuple(row["marts"] or ()),
                paged=row["feed"] == "people",
                description=text,
            )
        )
    return feeds


def to_raw_records(feed: Feed, decoded: DataFrame) -> DataFrame:
    """Load transforms: upper-case names, parse timestamp columns, stamp
    ``LOAD_TS`` with the fetch time, fit to the raw table. Keeps ``fetch_id``."""
    records = decoded.drop("page_no") if "page_no" in decoded.columns else decoded
    records = uppercase_columns(records)
    records = apply_timestamp_specs(records, feed.timestamp_cols)
    records = stamp_load_ts(records, "FETCHED_AT").withColumnRenamed("FETCH_ID", "fetch_id")
    return conform_to_schema(records.drop("FETCHED_AT"), feed.schema, keep=["fetch_id"])


def newest_fetch(records: DataFrame):
    """``(LOAD_TS, fetch_id)`` of the newest fetch with any record, or None.

    A global ``max`` over a struct: one row per partition before the final step.
    """
    return records.agg(F.max(F.struct("LOAD_TS", "fetch_id")).alias("_top")).first()["_top"]


def quarantine_log(warehouse: Warehouse, feed: str):
    """Quarantine log of one feed (one folder per feed, so feeds loading in
    parallel never write into the same folder)."""
    return warehouse.log(f"_quarantine/source={feed}", QUARANTINE, day_of="fetched_at")


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Quarantined responses of every feed."""
    full = T.StructType(QUARANTINE.fields + [T.StructField("LOAD_DATE", T.DateType()), T.StructField("source", T.StringType())])
    return warehouse.spark.read.schema(full).parquet(warehouse.path("raw", "_quarantine")).select(
        *QUARANTINE.fieldNames()
    )


def quarantine(
    warehouse: Warehouse, payloads: DataFrame, feed: str, builtin_rules: bool = True, pages: DataFrame | None = None,
    merge: bool = False,
) -> int:
    """Append responses of ``feed`` that yield no record to its quarantine log.

    With ``builtin_rules`` the built-in decoder's own reasons apply (missing
    fields, empty lists, pages after a stop); a user's decoder gets only the
    transport, HTTP and JSON failures. With ``merge``, responses already in the
    log are left out, so a rerun adds nothing.
    """
    mine = payloads.where(F.col("feed") == feed)
    if not builtin_rules:
        rows = failed_responses(mine)
    elif feed == "people":
        rows = quarantine_bad_payloads(mine, pages)
    else:
        rows = unpaged_quarantine(mine)
    log = quarantine_log(warehouse, feed)
    if merge:
        log.create_if_absent()
        key = ["fetch_id", "page_no"]
        rows = rows.dropDuplicates(key).join(log.read().select(*key), key, "left_anti")
    return log.append(rows)


def load_feed(
    spark: SparkSession, warehouse: Warehouse, feed: Feed, payloads: DataFrame, rebuild: bool = True
) -> LoadResult:
    """Decode one feed's landed responses and load its raw table.

    ``append``: every decoded record is appended to the log (no deduplication);
    an empty batch writes nothing. ``replace``: the newest fetch that decodes
    to any record replaces the snapshot (written first, then switched); when
    nothing decodes the previous snapshot stays. The feed's marts are rebuilt
    afterwards, even after an empty load (unless ``rebuild`` is False, when the
    caller rebuilds them). What the load did is stored (see :func:`load_reports`).
    """
    mine = payloads.where(F.col("feed") == feed.name)
    builtin_rules = BUILTIN.get(feed.name, (None,))[0] is feed.decode
    # The built-in paged decoder, its quarantine and the completeness check
    # share one page table instead of building it three times.
    pages = people_pages(mine) if feed.paged and builtin_rules else None

    def load() -> tuple[str, int, bool]:
        decoded = decode_people_pages(mine, pages) if pages is not None else feed.decode(mine)
        records = to_raw_records(feed, decoded)
        if feed.write_mode == "append":
            rows = warehouse.log(feed.raw_table, feed.schema, day_of="LOAD_TS").append(records.drop("fetch_id"))
            return ("appended" if rows else "unchanged"), rows, True
        top = newest_fetch(records)
        if top is None:
            return "unchanged", 0, True
        chosen = records.where(F.col("fetch_id") == F.lit(top["fetch_id"])).drop("fetch_id")
        rows = warehouse.snapshot("raw", feed.raw_table, feed.schema).replace(
            chosen, description=feed.description, source=f"fetch {top['fetch_id']}"
        )
        complete = True
        if feed.paged:
            fetch_pages = pages if pages is not None else people_pages(mine)
            fetch_pages = fetch_pages.where(F.col("fetch_id") == F.lit(top["fetch_id"]))
            complete = bool(fetch_pages.agg(F.min("complete")).first()[0])
        return "replaced", rows, complete

    # The quarantine log and the raw table are separate folders: write both at once.
    _, (action, rows, complete) = _in_parallel(
        [lambda: quarantine(warehouse, mine, feed.name, builtin_rules, pages), load]
    )
    rebuilt = rebuild_marts(warehouse, feed.marts) if rebuild else tuple(feed.marts)
    result = LoadResult(feed.name, feed.raw_table, action, rows, rebuilt, complete)
    warehouse.report_load(asdict(result))
    return result


def load_reports(warehouse: Warehouse) -> DataFrame:
    """One row for every load so far: what :class:`LoadResult` tells, and ``loaded_at``."""
    return warehouse.load_reports(f"{RESULT_SCHEMA}, loaded_at timestamp")


def _create_raw_table(warehouse: Warehouse, feed: Feed) -> None:
    if feed.write_mode == "append":
        warehouse.log(feed.raw_table, feed.schema, day_of="LOAD_TS").create_if_absent()
    else:
        table = warehouse.snapshot("raw", feed.raw_table, feed.schema)
        if table.current() is None:
            table.replace(warehouse.spark.createDataFrame([], feed.schema), description=feed.description)


def create_raw_tables(warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Create every raw table and quarantine log that does not exist yet, typed and empty."""
    _in_parallel(
        [lambda f=f: _create_raw_table(warehouse, f) for f in feeds]
        + [lambda f=f: quarantine_log(warehouse, f.name).create_if_absent() for f in feeds]
    )


def _in_parallel(tasks):
    """Run independent Spark actions from a few threads; results in task order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), 4)) as pool:
        return list(pool.map(lambda t: t(), tasks))


RESULT_SCHEMA = (
    "feed string, raw_table string, action string, rows_written bigint, "
    "marts_rebuilt array<string>, complete boolean"
)


def refresh_feeds(spark: SparkSession, warehouse: Warehouse, specs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Entry job: load every configured feed in its mode and rebuild its marts.

    Raw tables are created first if absent. Feeds load different tables, so
    their loads run concurrently; then every mart some feed lists is rebuilt
    once, after all loads, so a mart that reads several raw tables (the roster
    reads people and presence) sees this run's loads. Returns one row per
    feed: ``feed, raw_table, action, rows_written, marts_rebuilt, complete``.
    """
    feeds = feeds_from_specs(specs)
    create_raw_tables(warehouse, feeds)
    results = _in_parallel([lambda f=f: load_feed(spark, warehouse, f, payloads, rebuild=False) for f in feeds])
    marts = list(dict.fromkeys(m for f in feeds for m in f.marts))
    _in_parallel([lambda m=m: rebuild_marts(warehouse, [m]) for m in marts])
    rows = [(r.feed, r.raw_table, r.action, r.rows_written, list(r.marts_rebuilt), r.complete) for r in results]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def builtin_feed(specs: DataFrame, name: str) -> Feed:
    """The configured built-in feed ``name``."""
    return next(f for f in feeds_from_specs(specs.where(F.col("feed") == name)))


def ingest(spark: SparkSession, warehouse: Warehouse, specs: DataFrame, payloads: DataFrame, name: str) -> LoadResult:
    """Load one configured feed (see :func:`load_feed`)."""
    return load_feed(spark, warehouse, builtin_feed(specs, name), payloads)


HEADCOUNT = T.StructType(
    [
        T.StructField("MESSAGE", T.StringType()),
        T.StructField("NUMBER", T.LongType()),
        T.StructField("LISTED", T.LongType()),
        T.StructField("LOAD_TS", T.TimestampType()),
    ]
)


def decode_headcount(payloads: DataFrame) -> DataFrame:
    """Example user decoder: the stated and the listed head count of each
    usable presence response."""
    v = F.col(PARSED)
    people = presence_list(v)
    decoded = evaluate_once(
        parse_bodies(payloads),
        ["fetch_id", "fetched_at"],
        [
            F.col("ok").alias("_ok"),
            F.try_variant_get(v, "$.message", "string").alias("message"),
            F.try_variant_get(v, "$.number", "bigint").alias("number"),
            F.when(people.isNotNull(), F.size(people)).otherwise(F.lit(0)).cast("long").alias("listed"),
        ],
    )
    return decoded.where(F.col("_ok")).select("fetch_id", "message", "number", "listed", "fetched_at")


def _headcount_daily(warehouse: Warehouse) -> DataFrame:
    log = warehouse.log("presence_headcount", HEADCOUNT, day_of="LOAD_TS").read()
    return log.groupBy(F.to_date("LOAD_TS").alias("day")).agg(
        F.max("NUMBER").alias("max_number"), F.max("LISTED").alias("max_listed"), F.count(F.lit(1)).alias("loads")
    )


def headcount_feed(specs: DataFrame | None = None) -> Feed:
    """Example of a user-defined feed: head counts from presence responses,
    appended to ``presence_headcount`` with a daily mart. It reads the
    responses of the configured ``presence`` feed (checked in ``specs`` when
    given)."""
    from feedmart.plans.marts import register_mart

    register_mart("headcount_daily", _headcount_daily)
    source = "presence"
    if specs is not None and specs.where(F.col("feed") == source).isEmpty():
        raise ValueError("the headcount feed reads presence responses, which feed_specs does not configure")
    return Feed(
        name=source,
        raw_table="presence_headcount",
        schema=HEADCOUNT,
        decode=decode_headcount,
        write_mode="append",
        marts=("headcount_daily",),
        description="Stated and listed head counts per presence response",
    )
