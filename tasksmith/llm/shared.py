"""Helpers that the corpus operators share: reading, staging in the shared folder, word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.session import fresh_root

# A word is a run of anything but space, tab, line feed, vertical tab, form
# feed and carriage return. ``bytes.split()`` separates at the same six bytes.
WORD = r"[^\x20\x09-\x0D]+"
SEPARATORS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Later steps read finished files, so a lost executor costs no recomputation
    of what led here, and row ids made before this point stay as they are.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """UTF-8 bytes of a text; a null text is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def fold_remainder(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, even where ``use`` reads it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)
