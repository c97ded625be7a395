"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint's bits are the majority votes of its shingles' hashes. Two
fingerprints at most ``radius`` bits apart agree on at least two of
``radius + 2`` bit blocks, so fingerprints are grouped by every pair of blocks
and compared only within groups: no pair within the radius is missed. A group
is cut into tiles of equal bit counts and bounded size; tiles whose bit counts
differ by more than the radius cannot hold a pair and are never matched, the
others are compared whole with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tasksmith.llm.components import connected_components
from tasksmith.llm.shared import read, staged, utf8

SHINGLE = 3
RADIUS = 3
SEED = 42
# Fingerprints in a tile; a comparison of two tiles takes a few MB.
TILE = 2048
# Words hashed at a time, which bounds memory on very long texts.
BLOCK_BYTES = 1 << 20


def word_blocks(text: bytes, overlap: int, block: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in blocks, each starting with the last ``overlap`` words of the one before."""
    start, carried = 0, []
    while start < len(text):
        end = start + block
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words = carried + text[start:end].split()
        start = end
        if len(words) > overlap or start >= len(text):
            yield words
            carried = words[len(words) - overlap:] if overlap else []
        else:
            carried = words


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a UTF-8 text, as a signed number; 0 for a text without words."""
    votes, total = np.zeros(64, np.int64), 0
    for words in word_blocks(text.lower(), shingle - 1):
        if len(words) < shingle:
            if not words or total:
                continue
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
        for rows in np.array_split(digests, len(digests) // 65536 + 1):
            votes += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
        total += len(digests)
    bits = np.packbits(votes * 2 > total)
    return int(bits.view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series, shingle: pd.Series) -> pd.Series:
    return pd.Series(map(fingerprint, texts, shingle), dtype="int64")


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between two tiles that connect all that any pair within the radius connects.

    Every fingerprint reached for the first time adds one link, so a tile of
    copies yields as many links as it has members, not as its pairs.
    """
    near = np.vstack([np.bitwise_count(rows[:, None] ^ right[None, :]) <= radius
                      for rows in np.array_split(left, len(left) // 128 + 1)])
    links, reached = [], np.zeros(len(right), bool)
    waiting = near.any(axis=1)
    while waiting.any():
        frontier = np.array([waiting.argmax()])
        while len(frontier):
            waiting[frontier] = False
            found = np.flatnonzero(near[frontier].any(axis=0) & ~reached)
            if not len(found):
                break
            reached[found] = True
            links += zip(left[frontier[near[np.ix_(frontier, found)].argmax(axis=0)]].tolist(), right[found].tolist())
            frontier = np.flatnonzero(near[:, found].any(axis=1) & waiting)
            links += zip(left[frontier].tolist(), right[found[near[np.ix_(frontier, found)].argmax(axis=1)]].tolist())
    return [(a, b) for a, b in links if a != b]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values at most ``radius`` bits apart."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(blocks, 2)]
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    tiles = (keyed.join(sizes, "key")
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / F.lit(TILE))))
             .groupBy("key", F.bit_count("fingerprint").alias("ones"), "part")
             .agg(F.collect_list("fingerprint").alias("prints")))
    other = tiles.select(F.col("key").alias("key2"), F.col("ones").alias("ones2"), F.col("part").alias("part2"),
                         F.col("prints").alias("prints2"))
    pairs = tiles.join(other, (F.col("key") == F.col("key2")) & F.col("ones2").between(F.col("ones"), F.col("ones") + radius)
                       & ((F.col("ones") < F.col("ones2")) | (F.col("part") <= F.col("part2")))
                       # A lone fingerprint has nothing to find in its own tile.
                       & ((F.size("prints") > 1) | (F.col("ones") < F.col("ones2")) | (F.col("part") < F.col("part2"))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = {link for a, b in zip(batch["prints"], batch["prints2"]) for link in spanning_links(a, b, radius)}
            yield pd.DataFrame(list(links), columns=["a", "b"], dtype="int64")

    return pairs.select("prints", "prints2").mapInPandas(compare, "a long, b long")


def link_documents(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with ``fingerprint`` and ``component_id``, the least ``doc_id`` among all documents linked to it.

    Links run through chains of documents. Null and empty texts have
    fingerprint 0 and are linked to each other and to what lies near 0.
    Repeated ids keep their rows; the component of documents that all lack an
    id is null. The columns that ``docs`` brings are written once to the shared
    folder, so select what is needed first.
    """
    kept = [c for c in docs.columns if c != "_text"]
    marked = staged(docs.withColumn("fingerprint", fingerprints(utf8(F.col("_text")), F.lit(shingle))).select(*kept, "fingerprint"),
                    "fingerprints")
    first = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(near_links(first, radius))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")


def deduplicated(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates: that with the least id.

    Of repeated rows with that id one stays. Documents of a group without any
    ids leave one as well.
    """
    numbered = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    linked = link_documents(numbered.select("doc_id", "_row", F.col("text").alias("_text")), shingle, radius)
    # A group without ids is known by its fingerprint, which is all its members share.
    group = [F.coalesce(F.col("component_id"), F.col("fingerprint")), F.col("component_id").isNull()]
    stays = linked.groupBy(*group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return numbered.join(stays, "_row", "left_semi").drop("_row")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the least id among its near duplicates."""
    linked = link_documents(read(spark, root, "documents").select("doc_id", F.col("text").alias("_text")))
    return linked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
