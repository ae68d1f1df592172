"""Native Column expressions used by the models and serving queries.

Everything here except :func:`loose_key` compiles to JVM expressions inside
whole-stage code generation; :func:`loose_key` needs Unicode decomposition,
which Spark SQL lacks, and runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mean Earth radius in km for great-circle distances.
EARTH_RADIUS_KM = 6371.01
# Speed reported when a leg has no measurable positive speed (km/h).
DEFAULT_SPEED_KPH = 27600.0
# Profile image shown when a person has none, or only the placeholder logo.
FALLBACK_IMAGE_URL = "https://upload.wikimedia.org/wikipedia/commons/e/e5/NASA_logo.svg"
# Suffix that marks a placeholder profile image.
PLACEHOLDER_IMAGE_SUFFIX = "nasa-logo.svg"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: str | Column) -> Column:
    """Name match key: trim U+0020 spaces at both ends, then Unicode lower-case.

    No accent folding and no inner-space collapsing; ``trim`` strips plain
    spaces only, so no-break spaces are part of the key.
    """
    return F.lower(F.trim(_col(c)))


def json_name_field(c: str | Column) -> Column:
    """Text of the ``name`` field of a JSON object held as text.

    NULL when the text is NULL, is not JSON, is not an object or has no
    ``name``; a number or nested value under ``name`` gives its JSON text.
    """
    return F.try_variant_get(F.try_parse_json(_col(c)), "$.name", "string")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    return F.unix_seconds(_col(ts))


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Hours between two instants, counting whole-second boundaries crossed."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(3600.0)


def geo_distance_km(
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance on a sphere (haversine), NULL if any input is NULL.

    The haversine term is clamped at 1 with ``when`` rather than ``least``,
    because ``least(1, NULL)`` would turn a missing coordinate into a distance.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(h))


def speed_or_default(
    km: str | Column, hours: str | Column, default: float = DEFAULT_SPEED_KPH
) -> Column:
    """``km / hours`` when hours and the quotient are positive, else ``default``.

    A NULL distance, zero elapsed time or a stationary leg all give the default.
    """
    km, hours = _col(km), _col(hours)
    q = F.when(hours > 0, km / hours)
    return F.when((hours > 0) & (q > 0), q).otherwise(F.lit(float(default)))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def non_empty(c: str | Column) -> Column:
    """The value unless it is NULL or empty text."""
    return F.when(_col(c) != F.lit(""), _col(c))


def media_url(kind: str | Column, image_url: str | Column, url: str | Column) -> Column:
    """URL to display for a media item: image URL for images, URL for videos."""
    kind = _col(kind)
    return F.when(kind == "image", _col(image_url)).when(kind == "video", _col(url))


def image_or_default(
    c: str | Column,
    default: str = FALLBACK_IMAGE_URL,
    placeholder_suffix: str = PLACEHOLDER_IMAGE_SUFFIX,
) -> Column:
    """Replace a NULL, empty or placeholder image URL with ``default``."""
    c = _col(c)
    bad = c.isNull() | (c == "") | c.endswith(placeholder_suffix)
    return F.when(bad, F.lit(default)).otherwise(c)


def format_time(ts: str | Column) -> Column:
    """24-hour clock label such as ``02:05:00 UTC``."""
    return F.date_format(_col(ts), "HH:mm:ss 'UTC'")


def format_speed(c: str | Column) -> Column:
    """Whole km/h with thousands separators, halves to even: ``5,004 km/h``."""
    whole = F.bround(_col(c), 0)
    return F.concat(F.format_number(whole, 0), F.lit(" km/h"))


def _make_loose_key_udf():
    # Built in a closure so the function is shipped by value to Python
    # workers, which need not have this package installed.
    def loose(text):
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFD", text)
        stripped = "".join(ch for ch in decomposed if unicodedata.category(ch)[0] != "M")
        return re.sub(r"\s+", " ", stripped).strip(" ").lower()

    def run(names: pd.Series) -> pd.Series:
        return names.map(loose, na_action="ignore")

    return F.pandas_udf(run, T.StringType())


_loose_key_udf = _make_loose_key_udf()


def loose_key(c: str | Column) -> Column:
    """Forgiving name key: NFD, drop combining marks, any white space run to one
    space, trim, lower-case. Used only to suggest matches for names that the
    exact key misses."""
    return _loose_key_udf(_col(c))
