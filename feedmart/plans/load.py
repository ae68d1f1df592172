"""Load transforms applied to decoded records before they reach a raw table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.sources.payloads import parse_instant_or_fail


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case top-level column names; raise if two names collide."""
    names = [c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide when upper-cased: {df.columns}")
    return df.toDF(*names)


def parse_epoch(df: DataFrame, col: str, unit: str = "s") -> DataFrame:
    """Epoch number column to a UTC timestamp; an absent column is skipped."""
    if col not in df.columns:
        return df
    if isinstance(df.schema[col].dataType, T.TimestampType):
        return df
    c = F.col(col).cast("long")
    converters = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}
    if unit not in converters:
        raise ValueError(f"unknown epoch unit {unit!r}")
    return df.withColumn(col, converters[unit](c))


def parse_timestamp(df: DataFrame, col: str) -> DataFrame:
    """Date or timestamp text to a UTC timestamp; bad text fails the load."""
    if col not in df.columns:
        return df
    if isinstance(df.schema[col].dataType, T.TimestampType):
        return df
    return df.withColumn(col, parse_instant_or_fail(F.col(col).cast("string"), col))


def apply_timestamp_specs(df: DataFrame, specs: Iterable[tuple[str, str | None]]) -> DataFrame:
    """Apply ``(name, unit)`` specs: unit ``s``/``ms``/``us`` is epoch, None is text."""
    for name, unit in specs:
        col = name.upper() if name.upper() in df.columns else name
        df = parse_epoch(df, col, unit) if unit else parse_timestamp(df, col)
    return df


def stamp_load_ts(df: DataFrame, source: str = "fetched_at") -> DataFrame:
    """Set ``LOAD_TS`` to the fetch time of each record's response.

    One instant per fetch, never the job's own clock: a bulk load stamped with
    one clock reading would make every interval between fixes zero.
    """
    return df.withColumn("LOAD_TS", F.col(source).cast("timestamp"))


def conform_to_schema(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Fit records to a table by name: absent columns are NULL, types are cast,
    and a column the table does not know fails the load. ``keep`` columns pass
    through in front (for example the fetch a record came from)."""
    known = {f.name for f in schema.fields} | set(keep)
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    return df.select(
        *keep,
        *[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ],
    )
