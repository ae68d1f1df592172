"""Media models: staging, the latest-date mart and the media card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import media_url
from feedmart.operators import at_max, first_row, latest_per_key

STAGE_MEDIA_COLUMNS = [
    "COPYRIGHT",
    "APOD_DATE",
    "EXPLANATION",
    "HD_URL",
    "MEDIA_TYPE",
    "TITLE",
    "URL",
    "IMAGE_URL",
    "LOAD_TS",
]


def _upper(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def stage_media(media: DataFrame) -> DataFrame:
    """Staging view of media: upper-case names, no service version, and
    ``IMAGE_URL`` copied from ``URL`` for every media type."""
    m = _upper(media)
    return m.select(
        "COPYRIGHT",
        "APOD_DATE",
        "EXPLANATION",
        "HD_URL",
        "MEDIA_TYPE",
        "TITLE",
        "URL",
        F.col("URL").alias("IMAGE_URL"),
        "LOAD_TS",
    )


def latest_media(staged: DataFrame) -> DataFrame:
    """The media mart: every staged row on the greatest non-null ``APOD_DATE``."""
    return at_max(staged, "APOD_DATE").select(*STAGE_MEDIA_COLUMNS)


def media_of_the_day(latest: DataFrame) -> DataFrame:
    """One media item of the latest date, with the URL to display.

    The item is picked by ``TITLE``, ``URL``, newest load, then the other
    columns, a total order, so the answer is stable even when a task is rerun;
    ``DISPLAY_URL`` is the image URL for images, the URL for videos, else NULL.
    """
    rest = [c for c in STAGE_MEDIA_COLUMNS if c not in ("TITLE", "URL", "LOAD_TS")]
    pick = first_row(
        latest,
        [F.col("TITLE").asc_nulls_last(), F.col("URL").asc_nulls_last(), F.col("LOAD_TS").desc()]
        + [F.col(c).asc_nulls_last() for c in rest],
    )
    return pick.withColumn("DISPLAY_URL", media_url("MEDIA_TYPE", "IMAGE_URL", "URL"))


def media_latest_versions(media: DataFrame) -> DataFrame:
    """Latest load of each media item, identified by ``(apod_date, url)``.

    Rows tied on the load time are ordered by their other columns, a total
    order, so the kept row does not depend on task scheduling.
    """
    keyed = media.where(F.col("apod_date").isNotNull() & F.col("url").isNotNull())
    tiebreak = ["title", "explanation", "copyright", "hd_url", "media_type", "service_version"]
    return latest_per_key(
        keyed,
        ["apod_date", "url"],
        [F.col("load_ts").desc()] + [F.col(c).asc_nulls_last() for c in tiebreak],
    ).select(
        "apod_date",
        "url",
        "copyright",
        "explanation",
        "hd_url",
        "media_type",
        "service_version",
        "title",
        "load_ts",
    )
