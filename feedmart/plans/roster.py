"""Roster models: presence matching, the roster mart, its views and checks.

People are matched to the "who is up now" lists by an exact key,
``lower(trim(name))`` (plain spaces only, no accent folding). For each key
the newest presence row wins; ties are broken by craft so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import (
    image_or_default,
    json_name_field,
    loose_key,
    non_empty,
    normalize_key,
)
from feedmart.operators import at_max, filter_flag, latest_per_key, page_count, paginate
from feedmart.schemas import PEOPLE_OBJECT_FIELDS, PEOPLE_RECORD_FIELDS
from feedmart.sources.payloads import evaluate_once

ROSTER_COLUMNS = [
    "ASTRONAUT_ID",
    "NAME",
    "STATUS",
    "AGENCY",
    "NATIONALITY",
    "IS_IN_SPACE",
    "CURRENT_CRAFT",
    "AGE",
    "BIO",
    "PROFILE_IMAGE",
    "WIKIPEDIA_URL",
    "LOAD_TS",
]
PAGE_SIZE = 12


def _upper(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def keyed_presence(presence: DataFrame) -> DataFrame:
    """Presence rows with a non-null name, with ``name_key``."""
    p = _upper(presence)
    return p.where(F.col("NAME").isNotNull()).withColumn("name_key", normalize_key("NAME"))


def present_now(presence: DataFrame) -> DataFrame:
    """The newest presence row of each name key (``NAME, CRAFT, LOAD_TS, name_key``).

    Among rows tied on load time the first craft (NULL last) wins. A top-1 per
    key, so a name listed very often is reduced before the shuffle.
    """
    return latest_per_key(
        keyed_presence(presence),
        ["name_key"],
        [F.col("LOAD_TS").desc(), F.col("CRAFT").asc_nulls_last(), F.col("NAME").asc()],
    ).select("name_key", "NAME", "CRAFT", "LOAD_TS")


def stage_roster(people: DataFrame, presence: DataFrame) -> DataFrame:
    """Every people row, enriched with presence: ``IS_IN_SPACE`` and ``CURRENT_CRAFT``.

    A left join on the name key keeps one output row per people row (the
    presence side has one row per key). ``STATUS``, ``TYPE`` and ``AGENCY``
    become the ``name`` of their JSON objects. The source ``in_space`` flag is
    ignored; presence alone decides. Adaptive execution broadcasts the
    presence side when small and splits skewed name keys otherwise.
    """
    p = _upper(people)
    now = present_now(presence).select(
        F.col("name_key").alias("_key"), F.col("CRAFT").alias("CURRENT_CRAFT")
    )
    joined = p.withColumn("_pkey", normalize_key("NAME")).join(
        now, F.col("_pkey") == F.col("_key"), "left"
    )
    plain = [
        key.upper() for key, _ in PEOPLE_RECORD_FIELDS if key not in PEOPLE_OBJECT_FIELDS and key != "in_space"
    ]
    # The object names are computed once per row, so the mart's filter on
    # AGENCY does not parse the agency text a second time.
    named = evaluate_once(
        joined.withColumn("IS_IN_SPACE", F.col("_key").isNotNull()),
        [*plain, "IS_IN_SPACE", "CURRENT_CRAFT", "LOAD_TS"],
        [json_name_field(F.col(k.upper())).alias(k.upper()) for k in PEOPLE_OBJECT_FIELDS],
    )
    order = ["IS_IN_SPACE" if key == "in_space" else key.upper() for key, _ in PEOPLE_RECORD_FIELDS]
    return named.select(*order, "CURRENT_CRAFT", "LOAD_TS")


def roster(staged: DataFrame) -> DataFrame:
    """The roster mart: named people with a named agency."""
    return staged.where(F.col("AGENCY").isNotNull() & F.col("NAME").isNotNull()).select(
        F.col("ID").alias("ASTRONAUT_ID"),
        "NAME",
        "STATUS",
        "AGENCY",
        "NATIONALITY",
        "IS_IN_SPACE",
        "CURRENT_CRAFT",
        "AGE",
        "BIO",
        "PROFILE_IMAGE",
        F.col("WIKI").alias("WIKIPEDIA_URL"),
        "LOAD_TS",
    )


def roster_from_latest_load(people: DataFrame, presence: DataFrame) -> DataFrame:
    """The roster mart with presence taken only from the newest load."""
    latest = at_max(_upper(presence), "LOAD_TS")
    return roster(stage_roster(people, latest))


def roster_page(mart: DataFrame, show_all: bool = False, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """Roster view: everyone up now (unpaged), or page ``page`` of the whole
    roster ordered by ``ASTRONAUT_ID``."""
    if not show_all:
        return filter_flag(mart, "IS_IN_SPACE")
    return paginate(mart, [F.col("ASTRONAUT_ID").asc()], page, size).select(*ROSTER_COLUMNS)


def roster_summary(mart: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Header figures: roster rows, rows up now and pages of ``size``."""
    return mart.agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.count(F.when(F.col("IS_IN_SPACE"), 1)).alias("in_space_rows"),
    ).withColumn("pages", page_count(F.col("roster_rows"), size))


def roster_cards(mart: DataFrame) -> DataFrame:
    """Display fields of each roster card; optional fields only when present."""
    craft = F.when(F.col("IS_IN_SPACE") & (F.col("CURRENT_CRAFT") != ""), F.col("CURRENT_CRAFT"))
    return mart.select(
        "ASTRONAUT_ID",
        "NAME",
        "AGENCY",
        "NATIONALITY",
        "STATUS",
        image_or_default("PROFILE_IMAGE").alias("IMAGE_URL"),
        craft.alias("CRAFT_LABEL"),
        non_empty("WIKIPEDIA_URL").alias("WIKI_LINK"),
        non_empty("BIO").alias("BIO_TEXT"),
    )


def roster_agency_counts(mart: DataFrame) -> DataFrame:
    """Distinct people per agency, and how many of them are up now."""
    return mart.groupBy("AGENCY").agg(
        F.countDistinct("ASTRONAUT_ID").alias("people"),
        F.countDistinct(F.when(F.col("IS_IN_SPACE"), F.col("ASTRONAUT_ID"))).alias("in_space"),
    )


def _people_keys(people: DataFrame) -> DataFrame:
    p = _upper(people)
    return p.where(F.col("NAME").isNotNull()).select(
        F.col("ID"), F.col("NAME"), normalize_key("NAME").alias("name_key")
    )


def unmatched_presence_names(people: DataFrame, presence: DataFrame) -> DataFrame:
    """Names listed as up now that match no roster name, so the join loses them."""
    keyed = keyed_presence(presence)
    loads = keyed.groupBy("name_key").agg(F.countDistinct("LOAD_TS").alias("loads"))
    now = present_now(presence)
    known = _people_keys(people).select("name_key").distinct()
    return (
        now.join(known, "name_key", "left_anti")
        .join(loads, "name_key")
        .select("name_key", "NAME", "CRAFT", F.col("LOAD_TS").alias("last_seen"), "loads")
    )


def presence_match_rate(people: DataFrame, presence: DataFrame) -> DataFrame:
    """Per presence load: distinct listed name keys, how many match a roster
    name, how many the roster join loses, and the matched share (NULL for a
    load that lists no named person)."""
    loads = _upper(presence).select("LOAD_TS").distinct()
    members = keyed_presence(presence).select("LOAD_TS", "name_key").distinct()
    known = _people_keys(people).select("name_key").distinct().withColumn("_known", F.lit(True))
    per_load = (
        members.join(known, "name_key", "left")
        .groupBy("LOAD_TS")
        .agg(F.count(F.lit(1)).alias("listed"), F.count("_known").alias("matched"))
    )
    listed = F.coalesce(F.col("listed"), F.lit(0).cast("long"))
    matched = F.coalesce(F.col("matched"), F.lit(0).cast("long"))
    return loads.join(per_load, "LOAD_TS", "left").select(
        F.col("LOAD_TS").alias("load_ts"),
        listed.alias("listed"),
        matched.alias("matched"),
        (listed - matched).alias("unmatched"),
        F.when(listed > 0, matched / listed).alias("match_share"),
    )


def ambiguous_roster_names(people: DataFrame) -> DataFrame:
    """Name keys held by two or more distinct person ids, with the sorted ids."""
    pairs = _people_keys(people).select("name_key", "ID").distinct()
    return (
        pairs.groupBy("name_key")
        .agg(F.array_sort(F.collect_list("ID")).alias("ids"))
        .withColumn("id_count", F.size("ids").cast("long"))
        .where(F.col("id_count") >= 2)
        .select("name_key", "id_count", "ids")
    )


def near_miss_name_matches(people: DataFrame, presence: DataFrame) -> DataFrame:
    """Roster suggestions for unmatched presence names whose loose keys agree
    (accents, kinds and runs of white space ignored)."""
    unmatched = unmatched_presence_names(people, presence).select(
        "name_key", loose_key("name_key").alias("loose_key")
    )
    candidates = (
        _people_keys(people)
        .select(F.col("ID").alias("people_id"), F.col("NAME").alias("people_name"))
        .dropDuplicates(["people_id"])
        .withColumn("loose_key", loose_key("people_name"))
    )
    return unmatched.join(candidates, "loose_key").select(
        "name_key", "people_id", "people_name", "loose_key"
    )


def people_quality_report(people: DataFrame) -> DataFrame:
    """Five roster checks with the number of failing rows each."""
    p = _upper(people)
    base = p.agg(
        (F.count(F.lit(1)) - F.countDistinct("ID")).alias("repeated_id"),
        F.count(F.when(F.col("NAME").isNull(), 1)).alias("null_name"),
        F.count(F.when(json_name_field("AGENCY").isNull(), 1)).alias("agency_without_name"),
        F.count(F.when(F.col("DATE_OF_DEATH") < F.col("DATE_OF_BIRTH"), 1)).alias("death_before_birth"),
    )
    shared = (
        p.where(F.col("NAME").isNotNull())
        .groupBy(normalize_key("NAME").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("ID").alias("_ids"))
        .agg(F.coalesce(F.sum(F.when(F.col("_ids") >= 2, F.col("_rows"))), F.lit(0)).alias("shared_name"))
    )
    checks = ["repeated_id", "null_name", "agency_without_name", "death_before_birth"]
    unpivot = base.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failing_rows")) for c in checks])
        ).alias("_c")
    ).select("_c.*")
    return unpivot.unionByName(
        shared.select(F.lit("shared_name").alias("check_name"), F.col("shared_name").cast("long").alias("failing_rows"))
    )
