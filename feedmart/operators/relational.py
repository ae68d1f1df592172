"""Small relational building blocks shared by the models and serving queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns under new names, given as ``{new: old}``, in that order; an old one may repeat."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns (e.g. ``{"LATITUDE": "double"}``), keeping order."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every named column is non-null (NaN counts as a value)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_flag(df: DataFrame, col: str, show_all: bool = False) -> DataFrame:
    """Rows whose boolean ``col`` is true, or every row when ``show_all``."""
    return df if show_all else df.where(F.col(col))


def sort_desc(df: DataFrame, col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Newest first, NULL treated as the largest value, then ``tiebreak`` descending."""
    return df.orderBy(F.col(col).desc_nulls_first(), *[F.col(c).desc() for c in tiebreak])


def latest_rows(df: DataFrame, col: str, n: int = 1, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows with the greatest non-null ``col`` (a top-k, planned as
    ``TakeOrderedAndProject``: each partition keeps its own best ``n``)."""
    order = [F.col(col).desc(), *[F.col(c).desc() for c in tiebreak]]
    return df.where(F.col(col).isNotNull()).orderBy(*order).limit(n)


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row under ``order``; empty input gives no row."""
    return df.orderBy(*order).limit(1)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """First row of each key under ``order`` (e.g. newest load first).

    Written as ``row_number() = 1`` so Spark plans a partial top-1 per key
    before the shuffle (``WindowGroupLimit``): a key holding a large share of
    the rows sends only one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def at_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the column's greatest non-null value, ties kept.

    The maximum is an uncorrelated scalar subquery, computed with a partial
    aggregate and then used as a pushed-down filter. No rows when every value
    is NULL or the input is empty.
    """
    top = df.select(F.max(col)).scalar()
    return df.where(F.col(col) == top)


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """Zero-based page ``page`` of ``size`` rows under ``order``; empty past the end."""
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    return df.orderBy(*order).offset(page * size).limit(size)


def page_count(rows: Column, size: int) -> Column:
    """Pages of ``size`` needed for ``rows`` rows: 0, 12, 13, 25 give 0, 1, 2, 3 at 12."""
    return ((rows + F.lit(size - 1)) / F.lit(size)).cast("long")
