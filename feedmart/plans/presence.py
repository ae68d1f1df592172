"""Presence reports: crews per craft, changes between loads and stints aboard.

Loads are the distinct ``load_ts`` values of the presence table, one per
daily list, so the table of loads stays small whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators import at_max
from feedmart.plans.roster import keyed_presence


def _upper(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def craft_crew_counts(presence: DataFrame) -> DataFrame:
    """Head count per craft in the newest presence load (NULL craft its own row)."""
    latest = at_max(_upper(presence), "LOAD_TS")
    key = F.when(F.col("NAME").isNotNull(), F.lower(F.trim("NAME")))
    return latest.groupBy("CRAFT", "LOAD_TS").agg(F.countDistinct(key).alias("crew")).select(
        F.col("CRAFT").alias("craft"), "crew", F.col("LOAD_TS").alias("load_ts")
    )


def presence_daily_counts(presence: DataFrame) -> DataFrame:
    """Head count (distinct names) and listed rows per load and craft."""
    p = _upper(presence)
    key = F.when(F.col("NAME").isNotNull(), F.lower(F.trim("NAME")))
    return p.groupBy("LOAD_TS", "CRAFT").agg(
        F.countDistinct(key).alias("crew"), F.count(F.lit(1)).alias("listed")
    ).select(F.col("LOAD_TS").alias("load_ts"), F.col("CRAFT").alias("craft"), "crew", "listed")


def _loads(presence: DataFrame) -> DataFrame:
    """Distinct loads with their position and the loads before and after.

    One row per daily load, so it is broadcast: joined by shuffle, all members
    would meet on a few load times.
    """
    order = Window.orderBy("load_ts")
    return (
        _upper(presence)
        .select(F.col("LOAD_TS").alias("load_ts"))
        .distinct()
        .select(
            "load_ts",
            F.row_number().over(order).alias("load_no"),
            F.lag("load_ts").over(order).alias("prev_load"),
            F.lead("load_ts").over(order).alias("next_load"),
        )
    )


def _members(presence: DataFrame) -> DataFrame:
    return keyed_presence(presence).select(F.col("LOAD_TS").alias("load_ts"), "name_key").distinct()


def crew_changes(presence: DataFrame) -> DataFrame:
    """Arrivals and departures of name keys between consecutive loads."""
    loads = _loads(presence)
    members = _members(presence).join(F.broadcast(loads), "load_ts")
    arrivals = (
        members.where(F.col("prev_load").isNotNull())
        .join(
            members.select(F.col("load_ts").alias("prev_load"), "name_key"),
            ["prev_load", "name_key"],
            "left_anti",
        )
        .select("load_ts", "name_key", F.lit("arrival").alias("change"))
    )
    departures = (
        members.where(F.col("next_load").isNotNull())
        .join(
            members.select(F.col("load_ts").alias("next_load"), "name_key"),
            ["next_load", "name_key"],
            "left_anti",
        )
        .select(F.col("next_load").alias("load_ts"), "name_key", F.lit("departure").alias("change"))
    )
    return arrivals.unionByName(departures)


def presence_stints(presence: DataFrame) -> DataFrame:
    """Maximal runs of consecutive loads listing each name key.

    Gaps and islands: within a name key, ``load_no - row_number`` is constant
    along a run. A key has at most one row per load, so its window is bounded
    by the number of loads.
    """
    members = _members(presence).join(F.broadcast(_loads(presence).select("load_ts", "load_no")), "load_ts")
    per_key = Window.partitionBy("name_key").orderBy("load_no")
    runs = members.withColumn("_run", F.col("load_no") - F.row_number().over(per_key))
    return runs.groupBy("name_key", "_run").agg(
        F.min("load_ts").alias("first_load"),
        F.max("load_ts").alias("last_load"),
        F.count(F.lit(1)).alias("loads"),
    ).drop("_run")
