"""Generic DataFrame operators: ordered scans within a key, top-1 per key, paging."""

from feedmart.operators.relational import (
    at_max,
    cast_columns,
    filter_flag,
    filter_not_null,
    first_row,
    latest_per_key,
    latest_rows,
    page_count,
    paginate,
    project_rename,
    row_count,
    sort_desc,
)
from feedmart.operators.sequence import (
    DEFAULT_ROWS_PER_BUCKET,
    KeyedSequence,
    lag_struct,
)

__all__ = [
    "DEFAULT_ROWS_PER_BUCKET",
    "KeyedSequence",
    "at_max",
    "cast_columns",
    "filter_flag",
    "filter_not_null",
    "first_row",
    "lag_struct",
    "latest_per_key",
    "latest_rows",
    "page_count",
    "paginate",
    "project_rename",
    "row_count",
    "sort_desc",
]
