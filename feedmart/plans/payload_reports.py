"""Reports over landed responses: source health, quarantine and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import utc_day
from feedmart.schemas import DECLARED_BODY_KEYS, DECLARED_RECORD_KEYS
from feedmart.sources.payloads import (
    PARSED,
    classify_payloads,
    evaluate_once,
    parse_bodies,
    people_pages,
    position_decodes,
    presence_list,
)


def payload_feed_daily_counts(payloads: DataFrame) -> DataFrame:
    """Responses per feed and UTC day, split into usable and failed.

    A response is one distinct ``(fetch_id, page_no)``; copies count once. The
    first aggregation on the response key also removes the copies.
    """
    per_response = classify_payloads(payloads).groupBy("feed", "fetch_id", "page_no").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("ok").alias("ok")
    )
    return per_response.groupBy("feed", utc_day("fetched_at").alias("day")).agg(
        F.countDistinct("fetch_id").alias("fetches"),
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("ok"), 1)).alias("usable"),
    ).withColumn("failed", F.col("responses") - F.col("usable")).select(
        "feed", "day", "fetches", "responses", "usable", "failed"
    )


def _failure_reason(status: Column, body: Column, parsed: Column | None = None) -> Column:
    v = F.try_parse_json(body) if parsed is None else parsed
    not_object = v.isNull() | ~body.rlike(r"^[ \t\r\n]*\{")
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(status >= 400, F.lit("http_status"))
        .when(body.isNull() | not_object, F.lit("invalid_json"))
    )


def quarantine_bad_payloads(payloads: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Every landed response that yields no record, with the first reason that applies.

    Reasons in order: ``transport``, ``http_status``, ``invalid_json``,
    ``bad_fields`` (positions: a field missing or invalid; people: ``results``
    null), ``after_stop`` (people: page after the fetch stopped),
    ``no_records`` (presence: empty list; people: a read page adding nothing).
    Media responses that decode, even to all NULLs, are not listed. Copies of a
    row are listed as often as they landed. ``pages`` is
    :func:`~feedmart.sources.payloads.people_pages` of the same payloads, if
    already computed.
    """
    base = payloads.select("fetch_id", "page_no", "feed", "status", "body", "fetched_at")
    others = unpaged_quarantine(base.where(F.col("feed") != "people"))
    generic = _failure_reason(F.col("status"), F.col("body"))
    pages = (people_pages(payloads) if pages is None else pages).select(
        "fetch_id", "page_no", "results_null", "read", "n_records"
    )
    adds_nothing = F.col("n_records") == 0
    # Judged before the join, so that no body is shuffled.
    people = (
        base.where(F.col("feed") == "people")
        .select("fetch_id", "page_no", "feed", "status", "fetched_at", generic.alias("generic"))
        .join(pages, ["fetch_id", "page_no"])
        .withColumn(
            "reason",
            F.coalesce(
                "generic",
                F.when(F.col("results_null"), F.lit("bad_fields")),
                F.when(~F.col("read"), F.lit("after_stop")),
                F.when(adds_nothing, F.lit("no_records")),
            ),
        )
    )
    cols = ["fetch_id", "page_no", "feed", "status", "fetched_at", "reason"]
    return others.unionByName(people.select(*cols).where(F.col("reason").isNotNull()))


def failed_responses(payloads: DataFrame) -> DataFrame:
    """Quarantine rows for transport, HTTP and JSON failures only: the rules
    that hold whatever decoder a feed uses."""
    cols = ["fetch_id", "page_no", "feed", "status", "fetched_at"]
    reason = _failure_reason(F.col("status"), F.col("body"))
    return evaluate_once(payloads, cols, [reason.alias("reason")]).where(F.col("reason").isNotNull())


def unpaged_quarantine(payloads: DataFrame) -> DataFrame:
    """Quarantine rows of the unpaged feeds; row by row, so it also runs on a
    stream. Each body is parsed once for all the checks."""
    v = F.col(PARSED)
    generic = _failure_reason(F.col("status"), F.col("body"), v)
    listed = presence_list(v)
    reason = F.coalesce(
        generic,
        F.when((F.col("feed") == "positions") & ~position_decodes(v), F.lit("bad_fields")),
        F.when(
            (F.col("feed") == "presence") & (listed.isNull() | (F.size(listed) == 0)),
            F.lit("no_records"),
        ),
    )
    cols = ["fetch_id", "page_no", "feed", "status", "fetched_at"]
    return evaluate_once(parse_bodies(payloads), cols, [reason.alias("reason")]).where(F.col("reason").isNotNull())


def payload_unknown_keys(payloads: DataFrame) -> DataFrame:
    """Keys in usable responses (body level) or people records (record level)
    that the declared feed schemas do not know, with the responses holding each.

    Each body is parsed once; its keys and the keys of its object records come
    out as arrays, and copies of a response collapse when the exploded
    ``(response, key)`` pairs are made distinct, so no body is shuffled.
    """
    v = F.col(PARSED)
    results = F.try_variant_get(v, "$.results", "array<variant>")
    objects = F.filter(results, lambda r: F.schema_of_variant(r).startswith("OBJECT"))
    record_keys = F.array_distinct(F.flatten(F.transform(objects, lambda r: F.json_object_keys(F.to_json(r)))))
    per_response = evaluate_once(
        parse_bodies(payloads),
        ["feed", "fetch_id", "page_no"],
        [
            F.col("ok").alias("_ok"),
            F.json_object_keys("body").alias("_body_keys"),
            F.when(F.col("feed") == "people", record_keys).alias("_record_keys"),
        ],
    ).where(F.col("_ok"))
    declared = F.create_map(
        *[x for feed, keys in DECLARED_BODY_KEYS.items() for x in (F.lit(feed), F.array(*[F.lit(k) for k in keys]))]
    )
    body_keys = (
        per_response.select("feed", "fetch_id", "page_no", F.explode("_body_keys").alias("json_key"))
        .where(~F.coalesce(F.array_contains(declared[F.col("feed")], F.col("json_key")), F.lit(False)))
        .distinct()
    )
    record_keys = (
        per_response.select("feed", "fetch_id", "page_no", F.explode("_record_keys").alias("json_key"))
        .where(~F.col("json_key").isin(*DECLARED_RECORD_KEYS))
        .distinct()
    )
    cols = ["feed", "level", "json_key", "responses"]
    body_rows = body_keys.groupBy("feed", "json_key").agg(F.count(F.lit(1)).alias("responses"))
    record_rows = record_keys.groupBy("feed", "json_key").agg(F.count(F.lit(1)).alias("responses"))
    return body_rows.withColumn("level", F.lit("body")).select(*cols).unionByName(
        record_rows.withColumn("level", F.lit("record")).select(*cols)
    )
