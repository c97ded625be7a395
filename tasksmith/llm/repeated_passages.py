"""Removes passages that an earlier document, or the same one, already holds.

A window is a run of consecutive words; a word goes if any window over it
starts earlier as well. Equal windows share their minimiser, the least hash
among their short word groups. So consecutive windows with one minimiser are
packed into one string and travel together to the bucket of that minimiser,
where the windows are sorted and counted word by word. Minimisers are counted
first, as most occur once: text around those has no copy and stays where it is.

Two measures keep popular text from piling up in one task. Strings that a task
meets more than once leave it once; the later copies are settled on the spot.
Windows around a word group that is common everywhere, such as a licence line
in many different texts, travel singly to buckets of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasksmith.llm.shared import read, staged, utf8
from tasksmith.llm.simhash import word_blocks

WINDOW = 20
# Words in the groups that minimisers are chosen from.
GROUP = 6
# Packed strings in a bucket, which one task holds at a time.
BUCKET = 60_000
# The share of all strings that makes a minimiser common; so there are at most 20,000 of those.
COMMON = 1 / 20_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _group_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash for every run of ``size`` words."""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(size):
        mixed = (mixed ^ single[i:i + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def minimisers(words: list[bytes], window: int, group: int) -> tuple[np.ndarray, np.ndarray]:
    """The least group hash in every window of the words, as signed numbers, and the first place that has it."""
    least, width, span = _group_hashes(words, group), 1, window - group + 1
    place = np.arange(len(least))

    def lesser(shift: int) -> tuple[np.ndarray, np.ndarray]:
        left = least[:-shift] <= least[shift:]
        return np.where(left, least[:-shift], least[shift:]), np.where(left, place[:-shift], place[shift:])

    while width < span:
        step = min(width, span - width)
        least, place = lesser(step)
        width += step
    return least.view(np.int64), place


def _starts(*changes: np.ndarray) -> np.ndarray:
    """Where runs start in a row of windows, given arrays that each tell of a change from one window to the next."""
    return np.flatnonzero(np.r_[True, np.logical_or.reduce(changes)])


def packed_windows(text: bytes, window: int, group: int, repeated: np.ndarray,
                   common: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """(bucket key, first word, words, packed string) for every run of windows with one minimiser in one place.

    Only minimisers in ``repeated`` count. Equal windows are never in one
    string. Those with a minimiser in ``common`` come one by one, keyed by all their words.
    """
    at = 0
    for words in word_blocks(text, window - 1):
        if len(words) >= window:
            keys, place = minimisers(words, window, group)
            single = np.isin(keys, common)
            starts = _starts(single[1:], place[1:] != place[:-1])
            ends = np.r_[starts[1:], len(keys)]
            sought = np.isin(keys[starts], repeated)
            starts, ends = starts[sought], ends[sought]
            packed = b" ".join(words)
            edges = np.cumsum([0] + [len(w) + 1 for w in words])
            last = ends + window - 1
            rows = zip(keys[starts].tolist(), starts.tolist(), (last - starts).tolist(), edges[starts].tolist(), (edges[last] - 1).tolist())
            for key, start, length, left, right in rows:
                string = packed[left:right]
                if single[start]:
                    key = xxhash.xxh64_intdigest(string) - (1 << 63)
                yield key, at + start, length, string
        at += max(0, len(words) - window + 1)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted (start, end) spans with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_windows(strings: pd.DataFrame, window: int) -> pd.DataFrame:
    """(doc, print, start, length) of the words under windows that start earlier too, among packed strings with a common key."""
    strings = strings[strings["key"].duplicated(keep=False)]
    if not len(strings):
        return pd.DataFrame({"doc": [], "print": [], "start": [], "length": []}, dtype="int64")
    words = b" ".join(strings["string"]).split(b" ")
    number = pd.factorize(np.array(words, dtype=object))[0]
    # Sequences of twice the length are numbered by the pair of their halves, so equal numbers mean equal words.
    width, known = 1, {1: number}
    while 2 * width <= window:
        number = _paired(number[:-width], number[width:])
        width *= 2
        known[width] = number
    for part in sorted(known, reverse=True):
        if width + part <= window:
            count = len(words) - width - part + 1
            number = _paired(number[:count], known[part][width:width + count])
            width += part
    lengths = strings["length"].to_numpy()
    windows = lengths - window + 1
    row = np.repeat(np.arange(len(strings)), windows)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    number = number[(np.cumsum(lengths) - lengths)[row] + offset]
    again = np.flatnonzero(np.bincount(number)[number] > 1)
    row, offset, number = row[again], offset[again], number[again]
    doc, copy, start = (strings[c].to_numpy()[row] for c in ("doc", "print", "start"))
    start = start + offset
    order = np.lexsort((start, copy, doc, number))
    first = np.r_[True, number[order][1:] != number[order][:-1]]
    origin = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    # A row delivered twice is one document, not a repeat of itself.
    later = order[(doc[order] != doc[origin]) | (copy[order] != copy[origin]) | (start[order] != start[origin])]
    found = np.sort(later)
    if not len(found):
        return pd.DataFrame({"doc": [], "print": [], "start": [], "length": []}, dtype="int64")
    breaks = np.flatnonzero(np.r_[True, (row[found][1:] != row[found][:-1]) | (offset[found][1:] != offset[found][:-1] + 1)])
    sizes = np.diff(np.r_[breaks, len(found)])
    lead = found[breaks]
    return pd.DataFrame({"doc": doc[lead], "print": copy[lead], "start": start[lead], "length": sizes + window - 1})


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pd.factorize(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right)[0]


def repeats(texts: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Spans of words to remove: (``doc``, ``print``, ``start``, ``length``) for ``texts`` (``doc``, ``print``, ``text`` in UTF-8).

    Documents come in the order of ``doc`` and then ``print``. Spans may overlap.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"]):
                for words in word_blocks(text, window - 1):
                    if len(words) >= window:
                        values, place = minimisers(words, window, group)
                        key, times = np.unique(values[_starts(place[1:] != place[:-1])], return_counts=True)
                        found.append((np.full(len(key), row), key, times))
            if found:
                row, key, times = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"key": key, "doc": batch["doc"].to_numpy()[row], "print": batch["print"].to_numpy()[row], "times": times})

    strings = staged(texts.select("doc", "print", "text").mapInPandas(keys, "key long, doc long, print long, times long"), "minimisers")
    counts = staged(strings.groupBy("key").agg(F.sum("times").alias("times")).where("times > 1"), "minimisers")
    total = strings.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    hot = counts.where(F.col("times") > max(BUCKET // 10, total * COMMON)).select("key").collect()
    common = np.array([r["key"] for r in hot], np.int64)
    sought = strings.join(counts.select("key"), "key").groupBy("doc", "print").agg(F.collect_set("key").alias("keys"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            strings, spans, known, last = [], [], set(), None
            batch = batch.sort_values(["doc", "print"])
            for doc, copy, text, keys in zip(batch["doc"], batch["print"], batch["text"], batch["keys"]):
                if (doc, copy) == last:
                    continue
                last, again = (doc, copy), []
                for key, start, length, string in packed_windows(text, window, group, keys, common):
                    if string in known:
                        again.append((start, start + length))
                    else:
                        known.add(string)
                        strings.append((key, doc, copy, start, length, string))
                spans += [(start, doc, copy, start, end - start, None) for start, end in merged(again)]
            yield pd.DataFrame(strings + spans, columns=["key", "doc", "print", "start", "length", "string"])

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["string"].isna()
        return pd.concat([rows.loc[settled, ["doc", "print", "start", "length"]], repeated_windows(rows[~settled], window)])

    buckets = int(counts.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]) // BUCKET + 1
    return (texts.join(sought, ["doc", "print"]).mapInPandas(pack, "key long, doc long, print long, start long, length long, string binary")
            .groupBy(F.pmod("key", F.lit(buckets)).alias("bucket")).applyInPandas(settle, "doc long, print long, start long, length long"))


def kept_words(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Number of words, number removed, and the others joined by spaces."""
    total, removed, kept, spans = 0, 0, [], merged(spans)
    for words in word_blocks(text, 0):
        stay = np.ones(len(words), bool)
        for start, end in spans:
            stay[max(0, start - total):max(0, end - total)] = False
        kept.append(b" ".join(w for w, s in zip(words, stay.tolist()) if s) if not stay.all() else b" ".join(words))
        removed += len(words) - int(stay.sum())
        total += len(words)
    return total, removed, b" ".join(filter(None, kept)).decode()


@F.pandas_udf(StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string"))
def _kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = [kept_words(t, [] if s is None else [(r["start"], r["start"] + r["length"]) for r in s]) for t, s in zip(texts, spans)]
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, window: int = WINDOW, group: int = GROUP, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_words``, ``n_removed``, ``kept_text``) per document, without the words under repeated windows.

    The first of equal windows stays: that with the least ``key`` (a whole
    number; null counts as the largest), then the earliest start. Documents with equal keys follow by a hash
    of their text; rows equal in both are one document and fare alike. Null
    texts have no words.
    """
    body = utf8(F.col(text))
    marked = docs.select(F.col(key).alias("id"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                         F.xxhash64(body).alias("print"), body.alias("text"))
    # Both joins with the texts use the same columns, so Spark shuffles the texts once.
    spans = repeats(marked, window, group).groupBy("doc", "print").agg(
        F.collect_list(F.struct("start", "length")).alias("spans"))
    kept = marked.join(spans, ["doc", "print"], "left").select("id", _kept("text", "spans").alias("kept"))
    return kept.select(F.col("id").alias(key), "kept.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in passages found earlier, and a digest of what is left."""
    return without_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
