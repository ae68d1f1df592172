"""Publishing staging views and storing marts, with descriptions.

Staging models are published as temporary views (lazy; nothing stored). Marts
are computed and stored as :class:`~feedmart.sinks.SnapshotTable` versions, so
a rebuild replaces the previous mart only once the new one is written, and an
empty result does replace the mart. Descriptions travel as Spark column
comments and as rows of the warehouse ``docs`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators import filter_flag
from feedmart.plans.media import latest_media, media_of_the_day, stage_media
from feedmart.plans.roster import roster, stage_roster
from feedmart.plans.tracks import current_position, log_track_metrics, stage_positions, track_metrics
from feedmart.schemas import MEDIA, PEOPLE, POSITION_LOG, PRESENCE
from feedmart.sinks import Warehouse, with_comments

# Table and column descriptions of the published models.
MODEL_DOCS: dict[str, tuple[str, dict[str, str]]] = {
    "stage_positions": (
        "Position log staged for the track mart: load time as retrieval time.",
        {
            "RETRIEVED_AT": "When the fix was loaded (UTC); speeds are measured by it.",
            "LATITUDE": "Latitude in degrees.",
            "LONGITUDE": "Longitude in degrees.",
            "API_TIMESTAMP": "Time reported by the source, UTC wall clock without zone.",
        },
    ),
    "stage_media": (
        "Media items with upper-case columns and an image URL column.",
        {
            "APOD_DATE": "Day of the media item, midnight UTC.",
            "IMAGE_URL": "Copy of URL, for every media type.",
            "LOAD_TS": "When the item was loaded (UTC).",
        },
    ),
    "stage_roster": (
        "People enriched with presence: whether each is up now, and on which craft.",
        {
            "IS_IN_SPACE": "True when the name matches a name in the presence lists.",
            "CURRENT_CRAFT": "Craft of the newest presence row for the name.",
            "AGENCY": "Name of the person's agency.",
        },
    ),
    "track_metrics": (
        "Distance and speed between consecutive fixes of each object.",
        {
            "DISTANCE_TRAVELED_KM": "Great-circle distance from the previous fix, km.",
            "SPEED_KPH": "Distance over whole-second elapsed hours; 27600 when not positive.",
            "RETRIEVED_AT": "Load time of the fix (UTC).",
        },
    ),
    "latest_media": (
        "Media rows on the greatest date.",
        {"APOD_DATE": "The greatest media date.", "IMAGE_URL": "Copy of URL."},
    ),
    "roster": (
        "Named people with a named agency, with presence flag and current craft.",
        {
            "ASTRONAUT_ID": "Person id.",
            "WIKIPEDIA_URL": "Wiki link of the person.",
            "IS_IN_SPACE": "Listed as up now.",
        },
    ),
}

DOCS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a temporary view with column comments."""
    doc = MODEL_DOCS.get(name, ("", {}))[1]
    described = with_comments(df, doc)
    described.createOrReplaceTempView(name)
    return described


def store_mart(warehouse: Warehouse, name: str, df: DataFrame) -> int:
    """Store a mart as a new version of ``marts/<name>``; returns its rows."""
    text, doc = MODEL_DOCS.get(name, ("", {}))
    return warehouse.snapshot("marts", name).replace(df, description=text, comments=doc, source=name)


def write_docs(spark: SparkSession, warehouse: Warehouse, kinds: dict[str, str]) -> None:
    """Store table and column descriptions of the given models in ``docs``."""
    rows = []
    for model, kind in kinds.items():
        text, doc = MODEL_DOCS.get(model, ("", {}))
        rows.append((model, kind, None, text))
        rows.extend((model, kind, col, d) for col, d in doc.items())
    warehouse.snapshot("meta", "docs", DOCS_SCHEMA).replace(spark.createDataFrame(rows, DOCS_SCHEMA))


def raw_position_log(warehouse: Warehouse, name: str = "position_fixes"):
    return warehouse.log(name, POSITION_LOG, day_of="LOAD_TS")


def raw_snapshot(warehouse: Warehouse, name: str):
    schemas = {"media": MEDIA, "people": PEOPLE, "presence": PRESENCE}
    return warehouse.snapshot("raw", name, schemas[name])


def _track_metrics_from_log(warehouse: Warehouse) -> DataFrame:
    return log_track_metrics(raw_position_log(warehouse).read())


def _latest_media_from_raw(warehouse: Warehouse) -> DataFrame:
    return latest_media(stage_media(raw_snapshot(warehouse, "media").read()))


def _roster_from_raw(warehouse: Warehouse) -> DataFrame:
    return roster(
        stage_roster(raw_snapshot(warehouse, "people").read(), raw_snapshot(warehouse, "presence").read())
    )


# Marts a feed load can rebuild, computed from the warehouse's raw tables.
MART_BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "track_metrics": _track_metrics_from_log,
    "latest_media": _latest_media_from_raw,
    "roster": _roster_from_raw,
}


def register_mart(name: str, builder: Callable[[Warehouse], DataFrame]) -> None:
    """Make a user-defined mart available to feeds that list it."""
    MART_BUILDERS[name] = builder


def rebuild_marts(warehouse: Warehouse, names) -> tuple[str, ...]:
    """Rebuild and store the named marts from the raw tables."""
    for name in names:
        store_mart(warehouse, name, MART_BUILDERS[name](warehouse))
    return tuple(names)


def build_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    fixes: DataFrame,
    media: DataFrame,
    people: DataFrame,
    presence: DataFrame,
) -> DataFrame:
    """Rebuild every staging view and mart from raw tables, staging first.

    Returns one row per model: ``model, kind, row_count``.
    """
    views = {
        "stage_positions": stage_positions(fixes),
        "stage_media": stage_media(media),
        "stage_roster": stage_roster(people, presence),
    }
    counts = []
    for name, df in views.items():
        published = publish_view(df, name)
        counts.append((name, "view", published.count()))
    staged = {name: spark.table(name) for name in views}
    marts = {
        "track_metrics": track_metrics(fixes),
        "latest_media": latest_media(staged["stage_media"]),
        "roster": roster(staged["stage_roster"]),
    }
    for name, df in marts.items():
        counts.append((name, "table", store_mart(warehouse, name, df)))
    write_docs(spark, warehouse, {name: kind for name, kind, _ in counts})
    schema = "model string, kind string, row_count bigint"
    return spark.createDataFrame(counts, schema)


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Current version of a stored mart."""
    return warehouse.snapshot("marts", name).read()


def dashboard(track_metrics: DataFrame, latest_media: DataFrame, roster: DataFrame) -> DataFrame:
    """What the dashboard shows by default, from the stored marts: one row per item, told apart by ``panel``.

    The media card, everyone up now, and the current position of each object.
    An empty mart leaves the other panels as they are.
    """

    def panel(df: DataFrame, name: str, as_of: str, **columns: str) -> DataFrame:
        kinds = {"item_id": "long", "as_of": "timestamp", "media_title": "string", "person_name": "string", "speed_label": "string"}
        source = {"as_of": as_of, **columns}
        return df.select(F.lit(name).alias("panel"), *[(F.col(source[c]) if c in source else F.lit(None)).cast(t).alias(c) for c, t in kinds.items()])

    people = filter_flag(roster, "IS_IN_SPACE")
    return (
        panel(media_of_the_day(latest_media), "media", "APOD_DATE", media_title="TITLE")
        .unionByName(panel(people, "roster", "LOAD_TS", item_id="ASTRONAUT_ID", person_name="NAME"))
        .unionByName(panel(current_position(track_metrics), "position", "RETRIEVED_AT", item_id="track_id", speed_label="SPEED_LABEL"))
    )
