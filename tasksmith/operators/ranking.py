"""Ordered numbering that stays balanced when one key holds much of the data.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one
task, so a key holding a third of all rows (the company-wide task's thread, a
hot account) would become one giant sort. These helpers range-partition on the
full ordering instead, so a large key is split across many partitions, number
rows inside each partition, and add the counts of earlier partitions. The
correction table has at most one row per partition, that is per million input
rows, so it is safe to broadcast.

The range partitioner samples with a seed tied to the plan, so two branches
of one query could cut the ranges differently. The partitioned rows are
therefore written once with their partition id (a reliable checkpoint in the
shared checkpoint folder, which survives executor loss and cuts lineage), and
every later step reads that one copy. Only the ordering columns are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasksmith.session import checkpoint_dir

_P = "__part"
_LOCAL = "__local"
_BEFORE = "__before"
_ROW = "__row"


# Rows per range partition when the count is chosen from the input size.
ROWS_PER_RANGE = 1_000_000


def _ranged(df: DataFrame, sort_cols: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition ``df`` and pin each row's partition id in a checkpoint.

    The input is cached so its row count, range sampling, the shuffle and
    the checkpoint write evaluate it once; the caches are released once the
    copy exists. Without an explicit count, partitions hold about
    ``ROWS_PER_RANGE`` rows each, so ranges stay bounded on large inputs and a
    small batch is not spread over thousands of empty tasks.
    """
    checkpoint_dir(df.sparkSession)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    if partitions:
        n = partitions
    else:
        n = max(1, -(-source.count() // ROWS_PER_RANGE))
    # An explicit partition count is never coalesced by adaptive execution, so
    # partition ids follow the range order.
    ranged = source.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols) \
        .withColumn(_P, F.spark_partition_id()).withColumn(_ROW, F.monotonically_increasing_id()) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    pinned = ranged.checkpoint(eager=True)
    ranged.unpersist()
    source.unpersist()
    return pinned


def sequence_within(df: DataFrame, key: Sequence[str], order: Sequence[str],
                    out: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``key`` group.

    ``order`` lists column names; its last column must be unique (it breaks
    every tie and identifies the row). Rows of one group may span several
    partitions; each (partition, key) piece is numbered locally and shifted by
    the rows of the same key in earlier partitions.
    """
    key_cols, order_cols = list(key), list(order)
    row_id = order_cols[-1]
    narrow = df.select(*dict.fromkeys(key_cols + order_cols))
    ranged = _ranged(narrow, [F.col(c) for c in key_cols + order_cols], partitions)
    piece = Window.partitionBy(_P, *key_cols).orderBy(_ROW)
    local = ranged.withColumn(_LOCAL, F.row_number().over(piece))
    counts = ranged.groupBy(_P, *key_cols).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*key_cols).orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a partition can have rows in earlier partitions,
    # so this table has at most one row per partition.
    shifts = (counts.withColumn(_BEFORE, F.sum("__n").over(earlier))
              .where(F.col(_BEFORE) > 0)
              .select(_P, *key_cols, _BEFORE))
    seqs = (local.join(F.broadcast(shifts), [_P, *key_cols], "left")
            .select(row_id, (F.col(_LOCAL) + F.coalesce(F.col(_BEFORE), F.lit(0))).cast("bigint").alias(out)))
    return df.join(seqs, row_id)


def number_rows(df: DataFrame, order: Sequence[Column | str], start: int, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order``.

    Used to issue gap-free ids to accepted requests in request order. Rows
    are range-partitioned and sorted, numbered by position within their
    partition, and shifted by the row counts of earlier partitions (one row
    per partition, broadcast). Rows tied in ``order`` get distinct numbers in
    an unspecified order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _ranged(df, cols, partitions)
    counts = ranged.groupBy(_P).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded, single-partition running sum.
    shifts = counts.select(
        _P, F.coalesce(F.sum("__n").over(Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias(_BEFORE))
    # monotonically_increasing_id is (partition index << 33) + row index.
    local = F.col(_ROW) - F.shiftleft(F.col(_P).cast("bigint"), 33)
    return (ranged.join(F.broadcast(shifts), _P, "left")
            .withColumn(out, (F.lit(start) + F.col(_BEFORE) + local).cast("bigint"))
            .drop(_P, _ROW, _BEFORE))


def max_value(df: DataFrame, col: str, default: int = 0) -> int:
    """Largest value of a column as a Python int (one scalar to the driver)."""
    got = df.agg(F.max(col)).first()[0]
    return default if got is None else int(got)


def running_max(df: DataFrame, key: Sequence[str], order: str, value: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` over the rows of the same ``key`` up to this one in ``order``.

    ``order`` must be unique within a key. Like :func:`sequence_within`, each
    (partition, key) piece takes a local running maximum and the maximum of
    the same key in earlier partitions (at most one row per partition,
    broadcast).
    """
    key_cols = list(key)
    narrow = df.select(*dict.fromkeys(key_cols + [order, value]))
    ranged = _ranged(narrow, [F.col(c) for c in key_cols + [order]], partitions)
    upto = Window.partitionBy(_P, *key_cols).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__cm", F.max(value).over(upto))
    earlier = Window.partitionBy(*key_cols).orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
    carry = (ranged.groupBy(_P, *key_cols).agg(F.max(value).alias("__pm"))
             .withColumn("__carry", F.max("__pm").over(earlier))
             .where(F.col("__carry").isNotNull())
             .select(_P, *key_cols, "__carry"))
    maxima = (local.join(F.broadcast(carry), [_P, *key_cols], "left")
              .select(*key_cols, order, F.greatest("__cm", "__carry").alias(out)))
    return df.join(maxima, [*key_cols, order])


def with_next(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, out: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``order``, null for the last one.

    ``value`` must not be null. Rows of one key may span several partitions: the
    last row of a piece takes the first value of the key's next piece, which
    is carried back (at most one row per partition, broadcast).
    """
    key_cols = list(key)
    ranged = _ranged(df, [F.col(c) for c in key_cols + list(order)], partitions)
    piece = Window.partitionBy(_P, *key_cols).orderBy(_ROW)
    later = Window.partitionBy(*key_cols).orderBy(_P)
    carry = (ranged.groupBy(_P, *key_cols).agg(F.min_by(value, _ROW).alias("__first"))
             .withColumn("__carry", F.lead("__first").over(later))
             .where(F.col("__carry").isNotNull())
             .select(_P, *key_cols, "__carry"))
    return (ranged.withColumn(out, F.lead(value).over(piece)).join(F.broadcast(carry), [_P, *key_cols], "left")
            .withColumn(out, F.coalesce(out, "__carry")).select(*df.columns, out))
