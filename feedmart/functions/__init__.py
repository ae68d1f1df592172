"""Column-level functions: names, JSON fields, geography, time and display labels."""

from feedmart.functions.scalar import (
    DEFAULT_SPEED_KPH,
    EARTH_RADIUS_KM,
    FALLBACK_IMAGE_URL,
    PLACEHOLDER_IMAGE_SUFFIX,
    elapsed_hours,
    epoch_seconds,
    format_speed,
    format_time,
    geo_distance_km,
    image_or_default,
    json_name_field,
    loose_key,
    media_url,
    non_empty,
    normalize_key,
    speed_or_default,
    utc_day,
)

__all__ = [
    "DEFAULT_SPEED_KPH",
    "EARTH_RADIUS_KM",
    "FALLBACK_IMAGE_URL",
    "PLACEHOLDER_IMAGE_SUFFIX",
    "elapsed_hours",
    "epoch_seconds",
    "format_speed",
    "format_time",
    "geo_distance_km",
    "image_or_default",
    "json_name_field",
    "loose_key",
    "media_url",
    "non_empty",
    "normalize_key",
    "speed_or_default",
    "utc_day",
]
