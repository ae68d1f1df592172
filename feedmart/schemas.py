"""Table schemas and the declared shape of each feed's response body."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed responses: one row per response page.
PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("feed", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The append-only position log written by the positions feed.
POSITION_LOG = T.StructType(
    [
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("API_TIMESTAMP", T.TimestampType()),
        T.StructField("LOAD_TS", T.TimestampType()),
    ]
)

# The keyed position log written by the idempotent merge load.
KEYED_POSITION_LOG = T.StructType([T.StructField("fetch_id", T.LongType())] + POSITION_LOG.fields)

# Raw position fixes with object and sequence keys.
POSITION_FIXES = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("api_timestamp", T.TimestampType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)

# Fixes as a relay delivers them: out of load order, many at one instant.
FIX_DELIVERIES = T.StructType([*POSITION_FIXES.fields, T.StructField("delivered_at", T.TimestampType())])

# People record fields, in table order, as the paged roster feed sends them
# (lower-case JSON keys) with their stored types.
PEOPLE_RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("url", T.StringType()),
    ("name", T.StringType()),
    ("status", T.StringType()),
    ("type", T.StringType()),
    ("in_space", T.BooleanType()),
    ("time_in_space", T.StringType()),
    ("eva_time", T.StringType()),
    ("age", T.LongType()),
    ("date_of_birth", T.DateType()),
    ("date_of_death", T.DateType()),
    ("nationality", T.StringType()),
    ("bio", T.StringType()),
    ("twitter", T.StringType()),
    ("instagram", T.StringType()),
    ("wiki", T.StringType()),
    ("agency", T.StringType()),
    ("profile_image", T.StringType()),
    ("profile_image_thumbnail", T.StringType()),
    ("flights_count", T.LongType()),
    ("landings_count", T.LongType()),
    ("spacewalks_count", T.LongType()),
    ("last_flight", T.TimestampType()),
    ("first_flight", T.TimestampType()),
]

# Record fields whose value is a JSON object kept as JSON text.
PEOPLE_OBJECT_FIELDS = ("status", "type", "agency")

PEOPLE = T.StructType(
    [T.StructField(n.upper(), t) for n, t in PEOPLE_RECORD_FIELDS]
    + [T.StructField("LOAD_TS", T.TimestampType())]
)

PRESENCE = T.StructType(
    [
        T.StructField("NAME", T.StringType()),
        T.StructField("CRAFT", T.StringType()),
        T.StructField("LOAD_TS", T.TimestampType()),
    ]
)

MEDIA = T.StructType(
    [
        T.StructField("COPYRIGHT", T.StringType()),
        T.StructField("APOD_DATE", T.TimestampType()),
        T.StructField("EXPLANATION", T.StringType()),
        T.StructField("HD_URL", T.StringType()),
        T.StructField("MEDIA_TYPE", T.StringType()),
        T.StructField("SERVICE_VERSION", T.StringType()),
        T.StructField("TITLE", T.StringType()),
        T.StructField("URL", T.StringType()),
        T.StructField("LOAD_TS", T.TimestampType()),
    ]
)

# Top-level keys each feed's response body is declared to carry.
DECLARED_BODY_KEYS = {
    "positions": ("message", "timestamp", "iss_position"),
    "media": (
        "copyright",
        "date",
        "explanation",
        "hdurl",
        "media_type",
        "service_version",
        "title",
        "url",
    ),
    "presence": ("message", "number", "people"),
    "people": ("count", "next", "previous", "results"),
}

DECLARED_RECORD_KEYS = tuple(n for n, _ in PEOPLE_RECORD_FIELDS)
