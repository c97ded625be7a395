"""Shard documents along a Hilbert curve over their metadata.

Language, source and length are each quantised into equally filled bins; the
bins span a grid through which a Hilbert curve runs. Documents close on the
curve are close in every dimension, so a shard cut from it covers a small box
of metadata and readers can skip shards by any of the three.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasksmith.llm.shared import read, utf8

SHARDS = 40
BITS = 4
# Documents of one grid cell are spread over so many buckets by a hash of the
# id, so that a cell holding much of the corpus is ranked by many tasks.
SPREAD = 16


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each column of ``axes`` (dimensions x points, values below 2**bits).

    Skilling's method (2004): undo the rotations from the highest bit down,
    Gray-encode, and interleave the bits.
    """
    x = axes.astype(np.int64)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for row in x:
            flip = (row & q) != 0
            swap = np.where(flip, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(flip, low, swap)
            row ^= np.where(flip, 0, swap)
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn = np.where((x[-1] & q) != 0, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> bit) & 1)
    return index


def text_cuts(docs: DataFrame, column: str, bins: int) -> list[str]:
    """Up to ``bins - 1`` values of a text column that cut its rows into about equal parts."""
    counts = docs.where(F.col(column).isNotNull()).groupBy(column).count()
    running = counts.withColumn("share", F.sum("count").over(Window.orderBy(column)) / F.sum("count").over(Window.partitionBy()))
    cuts = (running.groupBy(F.ceil(F.col("share") * bins).alias("bin")).agg(F.max(column).alias("cut"))
            .orderBy("bin").limit(bins))
    return [r["cut"] for r in cuts.collect()][:bins - 1]


def number_cuts(docs: DataFrame, column: str, bins: int) -> list[int]:
    """Approximate quantiles that cut a number column's rows into ``bins`` parts."""
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    return docs.agg(F.percentile_approx(column, shares, F.lit(10_000)).alias("cuts")).first()["cuts"] or []


def bin_of(value: Column, cuts: list) -> Column:
    """Number of cuts below the value; null goes to bin 0."""
    return sum((F.when(value > F.lit(c), 1).otherwise(0) for c in sorted(set(cuts))), F.lit(0)).cast("int")


def shard(docs: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0).

    Shards are consecutive runs of the curve whose row counts are at most one
    apart. ``docs`` needs ``doc_id``, ``lang``, ``source`` and ``n_chars``; nulls
    count as the lowest value. Rows of one id that agree in all four may swap
    slots. An empty table stays empty.
    """
    bins = 1 << bits
    cuts = [text_cuts(docs, "lang", bins), text_cuts(docs, "source", bins), number_cuts(docs, "n_chars", bins)]

    @F.pandas_udf("long")
    def curve(lang: pd.Series, source: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([lang, source, chars]), bits))

    cell = curve(*(bin_of(F.col(c), k) for c, k in zip(("lang", "source", "n_chars"), cuts)))
    placed = docs.withColumn("_bucket", cell * SPREAD + F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    # At most 2**(3 * bits) * SPREAD rows, whatever the corpus holds.
    counts = placed.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    order = Window.partitionBy("_bucket").orderBy("doc_id", "n_chars", "source", "lang")
    return (placed.join(F.broadcast(offsets), "_bucket")
            .withColumn("_rank", F.col("_before") + F.row_number().over(order) - 1)
            .withColumn("shard", F.expr(f"cast(_rank * {shards} div _total as int)"))
            .withColumn("slot", F.col("_rank") - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
            .drop("_bucket", "_before", "_total", "_rank"))


def in_curve_order(sharded: DataFrame) -> DataFrame:
    """Sharded rows so that each file written from them covers one run of the curve and readers can skip the others."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, checksum, shard and slot. Shards hold equally many rows."""
    docs = read(spark, root, "documents").select(
        "doc_id", "lang", "source", "n_chars", F.octet_length(utf8(F.col("text"))).cast("long").alias("bytes"),
        F.crc32(utf8(F.col("text"))).alias("text_crc32"))
    return shard(docs).select(
        "doc_id", (F.col("bytes") + 16).alias("size"), "text_crc32", F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
