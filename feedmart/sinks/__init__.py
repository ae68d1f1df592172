"""Writing tables: append-only logs, replaceable snapshots, marts and views."""

from feedmart.sinks.store import (
    AppendLog,
    SnapshotTable,
    Warehouse,
    with_comments,
)

__all__ = ["AppendLog", "SnapshotTable", "Warehouse", "with_comments"]
