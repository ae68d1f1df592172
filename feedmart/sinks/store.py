"""Table storage on plain Parquet folders with a safe replace.

No transactional table format is assumed. Two kinds of table:

* :class:`AppendLog`: a log partitioned by UTC load day that only ever grows.
  Each append writes one folder, once, and is visible from its commit record on.
* :class:`SnapshotTable`: every replacement is written to a new version
  folder first; only after the write has finished is a version record added.
  Readers use the newest record, so they never see a half-written version, a
  failed write leaves the previous version current, and older versions stay
  readable for running readers. An upsert rewrites only the parts of the table
  that hold its keys.

A single writer per table is assumed. Nothing is deleted but what the writing
object itself has made: versions it has replaced (:meth:`SnapshotTable.expire`)
and appends without rows.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.session import checkpoint_root
from feedmart.sinks.records import RecordFolder

# Parts of a table that is updated by key. Each version record names them all.
PARTS = 64
_PART = "part"


def _new_name() -> str:
    """A name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def with_comments(df: DataFrame, comments: Mapping[str, str] | None) -> DataFrame:
    """Attach column descriptions as Spark column comments (kept in Parquet).

    Descriptions of columns the frame does not have are skipped.
    """
    if not comments:
        return df
    return df.select(
        *[
            F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
            for c in df.columns
        ]
    )


class SnapshotTable:
    """A table replaced whole or by key, with write-then-switch versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._versions = RecordFolder(spark, f"{self.path}/_versions")
        # Version records and data folders that this object has written.
        self._made: list[dict] = []
        self._folders: set[str] = set()

    def current(self) -> dict | None:
        """The newest version's record, or None before the first write.

        Only this one record is read, however many versions there are.
        """
        names = self._versions.names()
        if not names:
            return None
        record = self._versions.read(names[-1])
        if record["fetched_at"]:
            record["fetched_at"] = dt.datetime.fromisoformat(record["fetched_at"])
        return record

    def committed_batch(self) -> int | None:
        """Greatest streaming batch id recorded with a version, if any."""
        current = self.current()
        return None if current is None else current["batch_id"]

    def create_if_absent(self, description: str | None = None) -> bool:
        """Commit an empty typed first version if none exists; True if created."""
        if self.schema is None or self.current() is not None:
            return False
        self.replace(self.spark.createDataFrame([], self.schema), description=description)
        return True

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*paths)

    def read(self) -> DataFrame:
        """The current version; an empty typed table before the first write."""
        current = self.current()
        if current is None:
            if self.schema is None:
                raise FileNotFoundError(f"no version of {self.path} and no schema to start from")
            return self.spark.createDataFrame([], self.schema)
        return self._read(list(current["parts"].values()))

    def _commit(self, version: str, parts: dict[str, str], batch_id: int | None = None, **facts) -> None:
        before = self.committed_batch()
        record = {
            "version": version,
            "parts": parts,
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "batch_id": before if batch_id is None else max(batch_id, -1 if before is None else before),
            **{name: facts.get(name) for name in ("row_count", "description", "source", "fetch_id", "fetched_at")},
        }
        self._versions.write(f"{version}.json", record)
        self._made.append(record)
        self._folders |= {path for path in parts.values() if path.startswith(f"{self.path}/v={version}")}

    def replace(
        self,
        df: DataFrame,
        description: str | None = None,
        comments: Mapping[str, str] | None = None,
        source: str | None = None,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        fetch: tuple | None = None,
    ) -> int:
        """Write ``df`` as the new version, then switch readers to it.

        Returns the number of rows written. An empty ``df`` does replace the
        table (callers that must keep the previous snapshot check first).
        ``batch_id`` and ``fetch`` (``(fetched_at, fetch_id)``) record which
        stream batch and which landed fetch the version came from.
        """
        version = _new_name()
        folder = f"{self.path}/v={version}"
        writer = with_comments(df, comments).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        # Counted from the written files' footers: no second pass over the input.
        rows = self.spark.read.schema(df.schema).parquet(folder).count()
        fetched_at, fetch_id = fetch if fetch is not None else (None, None)
        self._commit(
            version, {"": folder}, batch_id, row_count=rows, description=description, source=source,
            fetch_id=fetch_id, fetched_at=fetched_at and fetched_at.isoformat(),
        )
        return rows

    def upsert(self, updates: DataFrame, keys: Sequence[str], batch_id: int | None = None) -> bool:
        """Replace all rows whose ``keys`` occur in ``updates`` by the rows of ``updates``.

        Rows are dealt over :data:`PARTS` parts by a hash of the keys, and only
        parts with updates are written anew. A ``batch_id`` that is already
        committed changes nothing; returns whether anything was written.
        """
        current = self.current() or {"parts": {}, "batch_id": None}
        if batch_id is not None and current["batch_id"] is not None and batch_id <= current["batch_id"]:
            return False
        part = F.pmod(F.hash(*keys), F.lit(PARTS)).cast("string")
        # Used three times below; a streaming batch would work through its state each time.
        checkpoint_root(self.spark)
        updates = updates.select(*self.schema.fieldNames()).checkpoint()
        touched = {r[0] for r in updates.select(part).distinct().collect()}
        if not touched:
            return False
        # A version written whole is dealt over the parts first.
        old = [path for name, path in current["parts"].items() if name in touched or name == ""]
        rows = updates
        if old:
            rows = self._read(old).join(updates.select(*keys).distinct(), list(keys), "left_anti").unionByName(updates)
        version = _new_name()
        folder = f"{self.path}/v={version}"
        rows.withColumn(_PART, part).repartition(_PART).write.mode("errorifexists").partitionBy(_PART).parquet(folder)
        written = [name for name in RecordFolder(self.spark, folder).names() if name.startswith(f"{_PART}=")]
        kept = {name: path for name, path in current["parts"].items() if name}
        self._commit(version, kept | {name[len(_PART) + 1 :]: f"{folder}/{name}" for name in written}, batch_id)
        return True

    def expire(self, keep: int = 10) -> None:
        """Delete what only versions before the last ``keep`` use, as far as this object wrote them.

        Readers of the last ``keep`` versions are not disturbed.
        """
        for record in self._made[:-keep]:
            self._versions.delete(f"{record['version']}.json")
        self._made = self._made[-keep:]
        used = {path for record in self._made for path in record["parts"].values()}
        folder = RecordFolder(self.spark, self.path)
        for path in self._folders - used:
            folder.delete(path[len(self.path) + 1 :])
        self._folders &= used


class AppendLog:
    """An append-only Parquet log partitioned by UTC day of a time column.

    Each append is a folder ``append_id=...`` of its own, partitioned by day,
    and counts once ``_commits`` holds a record of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        day_of: str,
        day_col: str = "LOAD_DATE",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.day_of = day_of
        self.day_col = day_col
        self._commits = RecordFolder(spark, f"{self.path}/_commits")

    def create_if_absent(self) -> bool:
        """Create the empty log if it does not exist; True if it was created."""
        if self._commits.names():
            return False
        self._commits.write("0", {"rows": 0})
        return True

    def read(self, with_day: bool = False) -> DataFrame:
        """The log's committed rows with exactly the declared columns (plus the
        day partition column when ``with_day``, for partition pruning)."""
        columns = self.schema.fieldNames() + ([self.day_col] if with_day else [])
        committed = self._commits.names()
        full = T.StructType([*self.schema.fields, T.StructField("append_id", T.StringType()), T.StructField(self.day_col, T.DateType())])
        if not committed:
            return self.spark.createDataFrame([], full).select(*columns)
        written = {name[len("append_id=") :] for name in RecordFolder(self.spark, self.path).names()}
        # A running append sorts after all committed ones; stopped ones are left out by name.
        rows = self.spark.read.schema(full).parquet(self.path).where(F.col("append_id") <= committed[-1])
        if stopped := sorted(written - set(committed)):
            rows = rows.where(~F.col("append_id").isin(stopped))
        return rows.select(*columns)

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append ``df`` (no deduplication); returns the rows appended.

        An empty batch writes nothing and returns 0. Appends of a stream name
        their ``batch_id``: one that is already committed is not repeated.
        """
        self.create_if_absent()
        name = _new_name()
        if batch_id is not None:
            name = f"{batch_id:020d}-{name[-8:]}"
            if done := [c for c in self._commits.names() if c.startswith(name[:21])]:
                return self._commits.read(done[0])["rows"]
        folder = f"append_id={name}"
        # Rows of a day go to a few tasks, so each day gets a few files.
        out = df.select(*self.schema.fieldNames()).withColumn(self.day_col, F.to_date(F.col(self.day_of))).hint("rebalance", self.day_col)
        out.write.mode("errorifexists").partitionBy(self.day_col).parquet(f"{self.path}/{folder}")
        # Counted from the written files' footers.
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}").count()
        if rows:
            self._commits.write(name, {"rows": rows})
        else:
            RecordFolder(self.spark, self.path).delete(folder)
        return rows


class Warehouse:
    """Folder layout of one deployment: raw tables, marts, quarantine and docs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshot(self, layer: str, name: str, schema: T.StructType | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{layer}/{name}", schema)

    def log(self, name: str, schema: T.StructType, day_of: str) -> AppendLog:
        return AppendLog(self.spark, f"{self.root}/raw/{name}", schema, day_of)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def report_load(self, report: dict) -> None:
        """Store what one load did, in a folder per UTC day."""
        now = dt.datetime.now(dt.timezone.utc)
        folder = RecordFolder(self.spark, self.path("meta", "loads", f"day={now:%Y-%m-%d}"))
        folder.write(f"{_new_name()}.json", report | {"loaded_at": now.isoformat()})

    def load_reports(self, schema: str) -> DataFrame:
        """All stored reports; none before the first load."""
        root = self.path("meta", "loads")
        if not RecordFolder(self.spark, root).names():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(root).drop("day")

    def scan(self, layer: str, name: str, schema: T.StructType | None = None, day_of: str = "LOAD_TS") -> DataFrame:
        """Read a table by logical name: a published view (``layer="views"``), a
        stored snapshot or mart, or an append-only log (``layer="log"``)."""
        if layer == "views":
            return self.spark.table(name)
        if layer == "log":
            if schema is None:
                raise ValueError("reading a log needs its schema")
            return self.log(name, schema, day_of).read()
        return self.snapshot(layer, name, schema).read()
