"""Decode landed API responses into typed records.

All decoders start from one usability flag, ``ok`` (see :func:`classify_payloads`),
and parse each body once into a ``VARIANT`` with ``try_parse_json``; fields are
then read with ``try_variant_get``, so a spoiled field yields NULL rather than
failing the job. Everything stays in JVM expressions; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.schemas import PEOPLE_OBJECT_FIELDS, PEOPLE_RECORD_FIELDS
from feedmart.session import stored

_OBJECT_START = r"^[ \t\r\n]*\{"
# Largest epoch second whose microseconds still fit a timestamp.
_MAX_EPOCH_SECONDS = 9223372036854
_DECIMAL = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
_DATE_START = r"^\s*[+-]?[0-9]{4,}"


PARSED = "_body"


def usable(status: Column, body: Column, parsed: Column | None = None) -> Column:
    """True when the call succeeded and the body is one JSON object; never NULL.

    ``parsed`` is the body already parsed with ``try_parse_json``, if at hand.
    """
    parsed = F.try_parse_json(body) if parsed is None else parsed
    is_object = parsed.isNotNull() & body.rlike(_OBJECT_START)
    return F.coalesce(status.isNotNull() & (status < 400) & is_object, F.lit(False))


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add the parsed body (``_body``, a variant) and ``ok``.

    Both the flag and every field read below come from this one parse:
    Catalyst keeps an expensive expression used more than once in its own
    projection instead of repeating it.
    """
    parsed = payloads.withColumn(PARSED, F.try_parse_json(F.col("body")))
    return parsed.withColumn("ok", usable(F.col("status"), F.col("body"), F.col(PARSED)))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``ok`` to every landed response, keeping all rows.

    A response is usable when its status is present and below 400 and its body
    parses as a JSON object. Transport failures (NULL status), error statuses,
    NULL or invalid bodies and non-object JSON all give ``ok = false``.
    """
    return payloads.withColumn("ok", usable(F.col("status"), F.col("body")))


def evaluate_once(df: DataFrame, keep: Sequence[str], columns: Sequence[Column]) -> DataFrame:
    """Select ``keep`` and ``columns``, computing each column once per row even
    when later filters use it.

    Catalyst pushes a filter below the projection that defines its columns and
    copies their expressions into it; for columns read from a parsed JSON body
    that means parsing the body again for every use. Emitting the columns
    through a one-element ``inline`` (a generator) keeps later filters above
    them, so each body is parsed once (about 3.5 times faster on a million
    responses).
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def _usable_feed(payloads: DataFrame, feed: str, keep: Sequence[str], columns: Sequence[Column]) -> DataFrame:
    """``keep`` and ``columns`` (read from the parsed body ``_body``) of the
    usable responses of ``feed``, each body parsed once."""
    parsed = parse_bodies(payloads.where(F.col("feed") == feed))
    return evaluate_once(parsed, keep, [F.col("ok").alias("_ok"), *columns]).where(F.col("_ok")).drop("_ok")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _coordinate(v: Column, path: str) -> Column:
    # A number or numeric text both read as text first, then cast. The pattern
    # keeps out what a cast alone accepts: type suffixes and hexadecimal.
    text = F.try_variant_get(v, path, "string")
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def _epoch_seconds(v: Column, path: str) -> Column:
    """Epoch seconds from a JSON number (truncated) or integer text."""
    raw = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(raw)
    text = F.try_variant_get(raw, "$", "string")
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith(
        "DECIMAL"
    )
    secs = (
        F.when(numeric, F.try_variant_get(raw, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("bigint"))
    )
    return F.when(secs.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), secs)


def position_fields(v: Column) -> tuple[Column, Column, Column]:
    """``(latitude, longitude, epoch seconds)`` of a parsed positions body, each
    NULL when missing or invalid; non-finite coordinates count as invalid."""
    lat = _coordinate(v, "$.iss_position.latitude")
    lon = _coordinate(v, "$.iss_position.longitude")
    return (
        F.when(_finite(lat), lat),
        F.when(_finite(lon), lon),
        _epoch_seconds(v, "$.timestamp"),
    )


def position_decodes(v: Column) -> Column:
    """Whether a usable, parsed positions body yields a fix (all three fields valid)."""
    lat, lon, secs = position_fields(v)
    return lat.isNotNull() & lon.isNotNull() & secs.isNotNull()


def decode_positions(payloads: DataFrame) -> DataFrame:
    """Typed fixes from usable ``positions`` responses; all or nothing per response.

    Latitude and longitude may be JSON numbers or numeric text; the timestamp
    is epoch seconds as a JSON number (fractions truncated) or integer text. A
    response missing or spoiling any of the three fields yields no row;
    non-finite coordinates are dropped too. Output: ``fetch_id, LATITUDE,
    LONGITUDE, API_TIMESTAMP, fetched_at``.
    """
    lat, lon, secs = position_fields(F.col(PARSED))
    decoded = _usable_feed(
        payloads,
        "positions",
        ["fetch_id", "fetched_at"],
        [lat.alias("LATITUDE"), lon.alias("LONGITUDE"), secs.alias("_secs")],
    )
    return decoded.where(
        F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull() & F.col("_secs").isNotNull()
    ).select(
        "fetch_id",
        "LATITUDE",
        "LONGITUDE",
        F.timestamp_seconds("_secs").alias("API_TIMESTAMP"),
        "fetched_at",
    )


def parse_instant_or_fail(text: Column, what: str) -> Column:
    """Date or timestamp text to a UTC instant; unparseable text fails the job.

    Date-only text gives midnight UTC; text with an offset is converted to UTC.
    """
    # Text of a time alone would parse as that time today.
    parsed = F.when(text.rlike(_DATE_START), F.try_to_timestamp(text))
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text)).cast("timestamp"))


def decode_media(payloads: DataFrame) -> DataFrame:
    """One media record per usable ``media`` response, lenient about keys.

    Missing keys and JSON nulls give NULL, extra keys are ignored and ``{}``
    gives one all-NULL record. ``date`` becomes ``APOD_DATE``; date text that
    parses as neither a date nor a timestamp fails the job.
    """
    v = F.col(PARSED)

    def text(key: str) -> Column:
        return F.try_variant_get(v, f"$.{key}", "string")

    decoded = _usable_feed(
        payloads,
        "media",
        ["fetch_id", "fetched_at"],
        [
            text("copyright").alias("COPYRIGHT"),
            text("date").alias("_date"),
            text("explanation").alias("EXPLANATION"),
            text("hdurl").alias("HD_URL"),
            text("media_type").alias("MEDIA_TYPE"),
            text("service_version").alias("SERVICE_VERSION"),
            text("title").alias("TITLE"),
            text("url").alias("URL"),
        ],
    )
    return decoded.select(
        "fetch_id",
        "COPYRIGHT",
        parse_instant_or_fail(F.col("_date"), "media date").alias("APOD_DATE"),
        "EXPLANATION",
        "HD_URL",
        "MEDIA_TYPE",
        "SERVICE_VERSION",
        "TITLE",
        "URL",
        "fetched_at",
    )


def presence_list(v: Column) -> Column:
    """The ``people`` array of a parsed presence body; NULL when missing or not an array."""
    return F.try_variant_get(v, "$.people", "array<variant>")


def decode_presence(payloads: DataFrame) -> DataFrame:
    """One row per element of ``people`` in usable ``presence`` responses.

    Names and crafts are kept exactly as sent. A missing, NULL or empty list
    gives no rows. Output: ``fetch_id, NAME, CRAFT, fetched_at``.
    """
    listed = _usable_feed(
        payloads, "presence", ["fetch_id", "fetched_at"], [presence_list(F.col(PARSED)).alias("_people")]
    )
    exploded = listed.select("fetch_id", F.explode("_people").alias("_p"), "fetched_at")
    return exploded.select(
        "fetch_id",
        F.try_variant_get("_p", "$.name", "string").alias("NAME"),
        F.try_variant_get("_p", "$.craft", "string").alias("CRAFT"),
        "fetched_at",
    )


def _json_present(v: Column, path: str) -> Column:
    """The value at ``path`` unless it is missing or JSON null."""
    value = F.variant_get(v, path, "variant")
    return F.when(value.isNotNull() & ~F.is_variant_null(value), value)


def with_address(rows: DataFrame) -> DataFrame:
    """Add ``address``, where each row is stored: its file and its place there.

    Rows that do not come straight from files have none and get no such column.
    """
    try:
        return rows.withColumn("address", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return rows


def _people_page_flags(payloads: DataFrame) -> DataFrame:
    """One narrow row per distinct page of each ``people`` fetch.

    Columns: ``fetch_id, page_no, address, fetched_at, status, ok, results_null,
    n_records, last``. Copies of a page are identical, so an aggregate on
    the page key removes them, keeping the address of one; bodies are parsed
    here once and not carried.
    """
    v = F.col(PARSED)
    records = F.try_variant_get(v, "$.results", "array<variant>")
    people = with_address(payloads.where(F.col("feed") == "people"))
    address = ["address"] if "address" in people.columns else []
    per_row = parse_bodies(people).select(
        "fetch_id",
        "page_no",
        *address,
        "fetched_at",
        "status",
        "ok",
        (F.col("ok") & F.is_variant_null(F.variant_get(v, "$.results", "variant"))).alias("results_null"),
        F.when(F.col("ok") & records.isNotNull(), F.size(records)).otherwise(F.lit(0)).alias("n_records"),
        (F.col("ok") & (F.coalesce(F.try_variant_get(v, "$.next", "string"), F.lit("")) == "")).alias("last"),
    )
    return per_row.groupBy("fetch_id", "page_no").agg(
        *[F.min(c).alias(c) for c in address],
        F.max("fetched_at").alias("fetched_at"),
        F.max("status").alias("status"),
        F.max("ok").alias("ok"),
        F.max("results_null").alias("results_null"),
        F.max("n_records").alias("n_records"),
        F.max("last").alias("last"),
    )


def people_pages(payloads: DataFrame, materialize: bool = True) -> DataFrame:
    """Each distinct page of every ``people`` fetch, with how the fetch reads it.

    Pages are read in ``page_no`` order from 1. Reading stops, adding nothing
    from that page, at an unusable page, at ``"results": null`` or at a page
    missing from the sequence; a page without ``results`` adds nothing and
    reading goes on; a page whose ``next`` is missing, NULL or empty is the
    last one read. Instead of walking pages one by one, the stop page of each
    fetch is ``least(first bad page, first missing page, first last page + 1)``
    from per-fetch aggregates and an anti join, so the work is a few
    aggregations and joins on ``fetch_id`` whatever the number of pages.

    The narrow per-page flags feed several branches; with ``materialize`` they
    are computed once and stored below ``spark.checkpoint.dir``, so bodies are
    not parsed once per branch.

    Columns: ``fetch_id, page_no, address, fetched_at, status, ok, results_null,
    n_records, read, stop_page, pages_landed, complete``.
    """
    flags = _people_page_flags(payloads)
    if materialize:
        flags = stored(flags, "people-pages")
    bad = ~F.col("ok") | F.col("results_null")
    per_fetch = flags.groupBy("fetch_id").agg(
        F.min(F.when(bad, F.col("page_no"))).alias("_first_bad"),
        F.min(F.when(~bad & F.col("last"), F.col("page_no"))).alias("_first_last"),
        F.count(F.lit(1)).alias("pages_landed"),
    )
    landed = flags.select("fetch_id", F.col("page_no").alias("_missing"))
    candidates = flags.select("fetch_id", (F.col("page_no") + 1).alias("_missing")).unionByName(
        flags.select("fetch_id", F.lit(1).alias("_missing"))
    )
    first_missing = (
        candidates.join(landed, ["fetch_id", "_missing"], "left_anti")
        .groupBy("fetch_id")
        .agg(F.min("_missing").alias("_first_missing"))
    )
    stops = per_fetch.join(first_missing, "fetch_id").select(
        "fetch_id",
        "pages_landed",
        F.least("_first_bad", "_first_missing", F.col("_first_last") + 1).alias("stop_page"),
        (
            F.col("_first_last").isNotNull()
            & (F.col("_first_last") < F.coalesce(F.col("_first_bad"), F.col("_first_missing")))
            & (F.col("_first_last") < F.col("_first_missing"))
        ).alias("complete"),
    )
    return (
        flags.join(stops, "fetch_id")
        .withColumn("read", (F.col("page_no") >= 1) & (F.col("page_no") < F.col("stop_page")))
        .drop("last")
    )


def _record_field(rec: Column, key: str, dtype) -> Column:
    if key in PEOPLE_OBJECT_FIELDS:
        return F.to_json(_json_present(rec, f"$.{key}"))
    name = dtype.simpleString()
    if name == "date":
        return F.try_to_date(F.try_variant_get(rec, f"$.{key}", "string"))
    if name == "timestamp":
        return F.try_to_timestamp(F.try_variant_get(rec, f"$.{key}", "string"))
    return F.try_variant_get(rec, f"$.{key}", name)


def people_record_columns(rec: Column) -> list[Column]:
    """The 24 typed roster columns of a people record variant, upper-cased."""
    return [_record_field(rec, key, dtype).alias(key.upper()) for key, dtype in PEOPLE_RECORD_FIELDS]


def decode_people_pages(payloads: DataFrame, pages: DataFrame | None = None, numbered: bool = False) -> DataFrame:
    """People records concatenated over the read pages of each fetch.

    One row per element of ``results`` on each read page, repeated records
    kept. ``STATUS``, ``TYPE`` and ``AGENCY`` hold the JSON text of those
    objects; dates and timestamps are parsed from ISO text in UTC. One copy of
    each page counts: the one whose address ``pages`` names. Records are taken
    from the bodies where these are stored, so no body is moved. Only rows that
    do not come straight from files have no address; their copies are removed
    by page first. ``numbered`` adds each record's place on its page, ``record_no``.
    """
    pages = people_pages(payloads) if pages is None else pages
    people = with_address(payloads.where(F.col("feed") == "people"))
    key = ["address"]
    if "address" not in people.columns:
        key = ["fetch_id", "page_no"]
        people = people.dropDuplicates(key)
    records = F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>")
    kept = [*(["address"] if "address" in key else []), *(["record_no"] if numbered else [])]
    decoded = people.select("*", F.posexplode(records).alias("record_no", "_rec")).select(
        "fetch_id", "page_no", *people_record_columns(F.col("_rec")), "fetched_at", *kept
    )
    # An inner join: a semi join would be moved below the records, to the bodies.
    read = pages.where("read").select(*[F.col(c).alias(f"_{c}") for c in key])
    same = [F.col(c) == F.col(f"_{c}") for c in key]
    return decoded.join(read, same).drop("address", *read.columns)


def people_fetch_completeness(payloads: DataFrame) -> DataFrame:
    """Per paged people fetch: pages landed and read, records, and whether it finished."""
    pages = people_pages(payloads)
    return pages.groupBy("fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max("pages_landed").alias("pages_landed"),
        F.count(F.when(F.col("read"), 1)).alias("pages_read"),
        F.coalesce(F.sum(F.when(F.col("read"), F.col("n_records"))), F.lit(0)).cast("long").alias("records"),
        F.max("complete").alias("complete"),
    )
