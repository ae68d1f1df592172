"""Expected-result SQL (DuckDB dialect) that states what several jobs return.

Each ``<job>.sql`` file beside the job's code (this folder for batch jobs,
``feedmart/streaming`` for streams, whose answer is their batch form's once
all input is processed) computes the job's result directly over the raw
tables, registered as views under their own names. A file may embed another
job's SQL as ``{job}``. Tests compare every job that has such a file with
DuckDB's answer.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
SQL_DIRS = (SQL_DIR, SQL_DIR.parent / "streaming")
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def sql_names() -> list[str]:
    """Jobs that have expected-result SQL (files starting with ``_`` are shared parts)."""
    return sorted(name for name in _files() if not name.startswith("_"))


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in SQL_DIRS for p in folder.glob("*.sql")}


def _part_names() -> list[str]:
    return sorted(_files())


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``, with embedded jobs expanded."""
    text = _files()[name].read_text()
    known = set(_part_names())

    def expand(match: re.Match) -> str:
        inner = match.group(1)
        return expected_sql(inner) if inner in known else match.group(0)

    return _PLACEHOLDER.sub(expand, text)


def all_expected_sql() -> dict[str, str]:
    return {name: expected_sql(name) for name in sql_names()}
