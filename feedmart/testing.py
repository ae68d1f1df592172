"""Helpers to compare a job's DataFrame with a DuckDB answer, as multisets."""

from __future__ import annotations

import datetime
import json
import math

import numpy as np

import duckdb
import pandas as pd
from pyspark.sql import types as T

TABLES = ("position_fixes", "fix_deliveries", "payloads", "people", "presence", "media", "feed_specs")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (np.ndarray, list, tuple, str)):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        return _norm_value(pd.Timestamp(v), digits)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return _norm_value(v.item(), digits)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True, separators=(",", ":"))
        except ValueError:
            return v
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    """Rows as sortable tuples: floats to ``digits`` significant digits,
    timestamps as UTC ISO text, NULLs as None."""
    cols = list(df.columns)
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v if not isinstance(v, pd.Timestamp) else v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r)), cols


def _whole_numbers(df: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    """Undo pandas' change of integer columns with missing values to floats."""
    for name, field in zip(df.columns, schema, strict=False):
        if isinstance(field.dataType, T.IntegralType) and pd.api.types.is_float_dtype(df[name]):
            df[name] = df[name].astype("Int64")
    return df


def spark_rows(sdf, digits: int = 9):
    pdf = _whole_numbers(sdf.toPandas(), sdf.schema)
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype(object).where(pdf[c].notna(), None)
            pdf[c] = pdf[c].map(lambda x: pd.Timestamp(x) if x is not None else None)
    return normalized_rows(pdf, digits)


def diff(spark_df, duck_df: pd.DataFrame, digits: int = 9) -> str | None:
    """None when both hold the same rows (column names compared case-insensitively)."""
    srows, scols = spark_rows(spark_df, digits)
    for c in duck_df.columns:
        if pd.api.types.is_datetime64_any_dtype(duck_df[c]):
            duck_df[c] = duck_df[c].astype(object).where(duck_df[c].notna(), None)
            duck_df[c] = duck_df[c].map(lambda x: pd.Timestamp(x) if x is not None else None)
    drows, dcols = normalized_rows(_whole_numbers(duck_df, spark_df.schema), digits)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: {scols} vs {dcols}"
    if srows == drows:
        return None
    from collections import Counter

    a, b = Counter(srows), Counter(drows)
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{len(srows)} vs {len(drows)} rows; only in Spark: {only_s}; only in DuckDB: {only_d}"
