"""Ordered scans within a key that stay balanced when one key is huge.

A plain ``lag(...) over (partition by key order by ts)`` sends every row of a
key to one task, and an unpartitioned ``lag`` sends the whole table to one
task. :class:`KeyedSequence` first counts rows per key (a partial aggregate
over the key and ordering columns only) and keeps the *hot* keys, those with
more than ``rows_per_bucket`` rows. That table is small (at most
``rows / rows_per_bucket`` rows) and is written to ``spark.checkpoint.dir``:

* No hot key: the plain window per key is already balanced and is used as is.
* Hot keys: each is cut into as many consecutive ranges ("buckets") of about
  ``rows_per_bucket`` rows as it needs. A row finds its bucket by a binary
  search in its key's cuts. The window runs over ``(key, bucket)``; the last
  row of each bucket is found with a hash aggregate and carried to the next
  bucket through a small per-bucket table, joined back on ``(key, bucket)``,
  the window's own partitioning, so the fact rows are not shuffled again. The
  hot-key table is broadcast only when its keys and cuts take at most
  :data:`BROADCAST_MAX_BYTES`; otherwise it is joined by shuffle, where
  adaptive execution splits skewed partitions.

Either way the result is exact: the same as the single window per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import stored

# Rows a single (key, bucket) window partition should hold at most, about.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Size up to which the table of hot keys and their cuts is broadcast.
BROADCAST_MAX_BYTES = 64 << 20
# Bytes of a hot key besides its cuts, about.
_KEY_BYTES = 128

BUCKET = "_seq_bucket"
_BUCKETS = "_seq_buckets"
_CUTS = "_seq_cuts"
# Most buckets of one key; its buckets grow beyond rows_per_bucket times this.
MAX_BUCKETS = 4096
_ORDER = "_seq_ord"
_CONST_KEY = "_seq_key"


def _order_key(df: DataFrame, order_cols: Sequence[str]) -> Column | None:
    """One exact, hash-aggregatable sort key for ``(timestamp, bigint)`` orderings.

    ``unix_micros(ts) * 2^64 + (id + 2^63)`` as ``DECIMAL(38,0)`` sorts like the
    pair, so the last row of a bucket can be found with ``max_by`` in a hash
    aggregate instead of ``max(struct)``, which needs a sort-based aggregate.
    """
    types = dict(df.dtypes)
    if len(order_cols) != 2 or types.get(order_cols[0]) != "timestamp" or types.get(order_cols[1]) != "bigint":
        return None
    big = "decimal(38,0)"
    micros = F.unix_micros(F.col(order_cols[0])).cast(big)
    seq = F.col(order_cols[1]).cast(big) + F.lit(str(2**63)).cast(big)
    return micros * F.lit(str(2**64)).cast(big) + seq


class KeyedSequence:
    """Rows of ``df`` in ``order_cols`` order (ascending, the first a timestamp)
    within ``keys``; an empty ``keys`` reads the whole table as one sequence.

    Keys must be non-null. Rows tied on every order column must be identical,
    or which one comes first is unspecified. Building the object runs one
    small job (the hot-key table); :meth:`lag` and :meth:`running_max` then
    return lazy DataFrames, and :meth:`finish` drops the helper columns.

    ``group``, if given, makes the rows of the sequence from those of ``df``: a
    grouping by the keys and order columns, which it keeps. Keys are sized by the
    rows it is given, so it is not computed only to be counted. Without hot keys
    these are dealt out by key first, and one exchange serves it and the window.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
        group: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.keys = list(keys) if keys else [_CONST_KEY]
        self.df = df if keys else df.withColumn(_CONST_KEY, F.lit(0))
        self.order_cols = list(order_cols)
        self.rows_per_bucket = int(rows_per_bucket)
        sizes = stored(self._hot_sizes(), "hot-keys")
        self.hot_keys, buckets, most = sizes.agg(F.count("*"), F.sum(_BUCKETS), F.max(_BUCKETS)).first()
        if group is not None:
            self.df = group(self.df if self.hot_keys else self.df.repartition(*self.keys))
        if self.hot_keys:
            self.small = self.hot_keys * _KEY_BYTES + 8 * buckets <= BROADCAST_MAX_BYTES
            # Steps of a binary search in the longest list of cuts.
            self.steps = [1 << k for k in reversed(range(int(most).bit_length()))]
            self.hot = stored(self._cuts(sizes, int(most)), "cuts")

    @property
    def split(self) -> bool:
        """Whether any key is cut into buckets."""
        return self.hot_keys > 0

    def _with_id(self) -> bool:
        types = dict(self.df.dtypes)
        return len(self.order_cols) >= 2 and types.get(self.order_cols[1]) == "bigint"

    def _position(self) -> Column:
        """A double that never decreases along the order of a hot key.

        The time in microseconds; for a ``(timestamp, bigint)`` ordering
        ``(t - t0) * 2^k + (id - id0)``, with ``2^k`` above the key's id range,
        so that rows which share one time are still told apart by id.
        """
        position = (F.unix_micros(F.col(self.order_cols[0])) - F.col("_seq_t0")).cast("double")
        if self._with_id():
            position = position * F.col("_seq_scale") + (F.col(self.order_cols[1]) - F.col("_seq_i0")).cast("double")
        return position

    def _hot_sizes(self) -> DataFrame:
        """Every key with more than a bucket of rows, the buckets it needs, and where its positions start."""
        t = F.unix_micros(F.col(self.order_cols[0]))
        aggs = [F.count(F.lit(1)).alias("_seq_n"), F.min(t).alias("_seq_t0")]
        if self._with_id():
            idc = self.order_cols[1]
            id_span = (F.max(idc) - F.min(idc)).cast("double")
            aggs += [F.min(idc).alias("_seq_i0"), F.pow(F.lit(2.0), F.ceil(F.log2(id_span + F.lit(1.0)))).alias("_seq_scale")]
        hot = self.df.groupBy(*self.keys).agg(*aggs).where(F.col("_seq_n") > F.lit(self.rows_per_bucket))
        buckets = F.least(F.ceil(F.col("_seq_n") / self.rows_per_bucket), F.lit(MAX_BUCKETS)).cast("long")
        return hot.withColumn(_BUCKETS, buckets).drop("_seq_n")

    def _hot(self, hot: DataFrame) -> DataFrame:
        return F.broadcast(hot) if self.small else hot

    def _cuts(self, sizes: DataFrame, most: int) -> DataFrame:
        """The hot keys with the positions at which their buckets are cut.

        The cuts are approximate quantiles of the rows' positions, so buckets
        hold about equally many rows however unevenly these lie in time. All keys
        are measured at the quantiles of the largest one; each keeps those nearest
        to its own.
        """
        shares = [i / most for i in range(1, most)]
        facts = [c for c in sizes.columns if c not in self.keys]
        measured = self.df.join(self._hot(sizes), self.keys).groupBy(*self.keys).agg(
            F.percentile_approx(self._position(), shares, max(10_000, 10 * most)).alias("_seq_q"),
            *[F.first(c).alias(c) for c in facts],
        )
        own = F.transform(
            F.sequence(F.lit(1).cast("long"), F.col(_BUCKETS) - 1),
            lambda i: F.get("_seq_q", F.floor(i * most / F.col(_BUCKETS)).cast("int") - 1),
        )
        cuts = measured.withColumn(_CUTS, F.array_distinct(own)).drop("_seq_q")
        return cuts.withColumn(_BUCKETS, F.size(_CUTS).cast("long") + 1)

    def _bucketed(self) -> DataFrame:
        """The rows with ``_seq_bucket`` and ``_seq_buckets`` (1 for keys not cut)."""
        cuts, at = F.col(_CUTS), F.col("_seq_at")

        def onward(found: Column, step: Column) -> Column:
            """Take the step if the cuts up to there all lie below the position."""
            return F.when(F.get(cuts, found + step - 1) < at, found + step).otherwise(found)

        # A row's bucket is the number of cuts below its position.
        below = F.reduce(F.array(*map(F.lit, self.steps)), F.lit(0), onward).cast("long")
        rows = self.df.join(self._hot(self.hot), self.keys, "left").withColumn("_seq_at", self._position())
        return (
            rows.withColumn(BUCKET, F.when(cuts.isNull(), F.lit(0).cast("long")).otherwise(below))
            .withColumn(_BUCKETS, F.coalesce(F.col(_BUCKETS), F.lit(1).cast("long")))
            .drop("_seq_t0", "_seq_i0", "_seq_scale", "_seq_at", _CUTS)
        )

    def _bucket_last_rows(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """The last row of each ``(key, bucket)`` of cut keys, as ``_seq_last``.

        Only rows of cut keys reach here, so the exact decimal order key is
        computed for them alone.
        """
        cols = [*self.order_cols, *fields]
        key = _order_key(df, self.order_cols)
        if key is None:
            rec = F.struct(*[F.col(c).alias(c) for c in cols])
            return df.groupBy(*self.keys, BUCKET).agg(F.max(rec).alias("_seq_last"))
        picked = df.withColumn(_ORDER, key).groupBy(*self.keys, BUCKET).agg(
            *[F.max_by(c, _ORDER).alias(c) for c in cols]
        )
        return picked.select(*self.keys, BUCKET, F.struct(*[F.col(c) for c in cols]).alias("_seq_last"))

    def lag(self, fields: Sequence[str] = (), out: str = "prev") -> DataFrame:
        """Add ``out``: the previous row's ``order_cols + fields`` as one struct.

        ``out`` is NULL only for the first row of a key. The whole struct is
        carried, so a true NULL field is never overwritten.
        """
        rec = F.struct(*[F.col(c).alias(c) for c in [*self.order_cols, *fields]])
        if not self.split:
            w = Window.partitionBy(*self.keys).orderBy(*self.order_cols)
            return (
                self.df.withColumn(out, F.lag(rec).over(w))
                .withColumn(BUCKET, F.lit(0).cast("long"))
                .withColumn(_BUCKETS, F.lit(1).cast("long"))
            )
        bucketed = self._bucketed()
        within = Window.partitionBy(*self.keys, BUCKET).orderBy(*self.order_cols)
        lagged = bucketed.withColumn("_seq_prev", F.lag(rec).over(within))
        last = self._bucket_last_rows(bucketed.where(F.col(_BUCKETS) > 1), fields)
        carry = last.select(
            *self.keys,
            BUCKET,
            F.lag("_seq_last").over(Window.partitionBy(*self.keys).orderBy(BUCKET)).alias("_seq_carry"),
        )
        return (
            lagged.join(carry, [*self.keys, BUCKET], "left")
            .withColumn(out, F.coalesce(F.col("_seq_prev"), F.col("_seq_carry")))
            .drop("_seq_prev", "_seq_carry")
        )

    def running_max(self, df: DataFrame, value: Column, out: str) -> DataFrame:
        """Add ``out``: the running maximum of ``value`` up to each row of its key.

        ``df`` is :meth:`lag`'s result (or derived from it, keeping the bucket
        columns). Cut keys take the maximum within each bucket, completed with
        the maximum of all earlier buckets of the key.
        """
        df = df.withColumn("_seq_val", value)
        frame = (Window.unboundedPreceding, Window.currentRow)
        if not self.split:
            w = Window.partitionBy(*self.keys).orderBy(*self.order_cols).rowsBetween(*frame)
            return df.withColumn(out, F.max("_seq_val").over(w)).drop("_seq_val")
        within = Window.partitionBy(*self.keys, BUCKET).orderBy(*self.order_cols).rowsBetween(*frame)
        earlier = Window.partitionBy(*self.keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        per_bucket = (
            df.where(F.col(_BUCKETS) > 1)
            .groupBy(*self.keys, BUCKET)
            .agg(F.max("_seq_val").alias("_seq_bmax"))
            .select(*self.keys, BUCKET, F.max("_seq_bmax").over(earlier).alias("_seq_before"))
        )
        return (
            df.withColumn("_seq_run", F.max("_seq_val").over(within))
            .join(per_bucket, [*self.keys, BUCKET], "left")
            .withColumn(out, F.greatest(F.col("_seq_run"), F.col("_seq_before")))
            .drop("_seq_val", "_seq_run", "_seq_before")
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop the helper columns (bucket columns and the constant key)."""
        return df.drop(BUCKET, _BUCKETS, _CONST_KEY)


def lag_struct(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    fields: Sequence[str] = (),
    out: str = "prev",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    keep_buckets: bool = False,
) -> DataFrame:
    """Add ``out``, the previous row within a key (see :class:`KeyedSequence`).

    ``keep_buckets`` keeps the ``_seq_bucket`` and ``_seq_buckets`` columns.
    """
    seq = KeyedSequence(df, keys, order_cols, rows_per_bucket)
    lagged = seq.lag(fields, out)
    return lagged.drop(_CONST_KEY) if keep_buckets else seq.finish(lagged)
