"""Find benchmark passages in documents, exact or lightly edited.

Texts are compared as sequences of words without case and ASCII punctuation.
The search has three steps, all over every window of every document that is as
long as a benchmark item:

1. A window can only be within the allowed edits of an item if nearly all of its
   words occur in some item and, as a few edits leave a longer run untouched, if
   it shares three words in a row with one. Running sums discard the others.
2. The windows left are embedded by random walks (Chakraborty, Goldenberg and
   Koucky, 2016): at every step the walk writes the word it stands on and moves
   on or stays, by a coin that depends on step and word. Walks over sequences a
   few edits apart soon meet again, so edit distance becomes Hamming distance,
   and sampled positions of the two walks agree with fair probability. Every
   repetition hashes a few sampled positions; items and windows that share a
   hash become candidates.
3. Candidates are verified by their exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import read, utf8

# Edits, in words, that an occurrence may have per word of the item.
EDIT_SHARE = 0.2
# Walks per window, signatures per walk and positions per signature. An item
# with the most edits allowed is found with probability of at least RECALL, as
# the tests measure.
WALKS, SIGNATURES, POSITIONS = 4, 6, 3
RECALL = 0.95
# Items searched for at a time; larger benchmarks take further passes.
ITEMS_PER_PASS = 20_000

# Upper-case letters become lower-case; ASCII punctuation is deleted.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Windows walked at a time; their walks take about a kilobyte each.
WINDOWS_AT_ONCE = 50_000
RUN_BITS = 22


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER, PUNCTUATION).split()


def edit_distance_within(pattern: list, text: list) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any run of ``text``, and where that run ends (exclusive).

    Myers' bit-vector search (1999): one integer holds a whole column of the
    distance table.
    """
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    at: dict = {}
    for i, word in enumerate(pattern):
        at[word] = at.get(word, 0) | 1 << i
    up, down, score = full, 0, m
    best, end = m, 0
    for j, word in enumerate(text):
        same = at.get(word, 0)
        vertical = same | down
        diagonal = (((same & up) + up) ^ up) | same
        rise, fall = down | (~(diagonal | up) & full), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (~(vertical | rise) & full), rise & vertical
        if score < best:
            best, end = score, j + 1
    return best, end


def scrambled(values: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def signatures(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of sampled walk positions for every window, once per repetition.

    ``symbols`` are 64-bit word hashes; window k has ``lengths[k]`` of them from
    ``starts[k]`` on. A walk takes twice as many steps and writes 0 once it is
    past the window's end.
    """
    rng = np.random.default_rng(11)
    steps, ends, everyone = 2 * int(lengths.max()), starts + lengths, np.arange(len(starts))
    for walk in range(WALKS):
        coins = scrambled(np.arange(steps, dtype=np.uint64) + np.uint64(walk << 32)) | np.uint64(1)
        written, at = np.zeros((steps, len(starts)), np.uint64), starts.copy()
        for step in range(steps):
            inside = at < ends
            written[step] = np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], np.uint64(0))
            at += ((written[step] * coins[step]) >> np.uint64(63)).astype(np.int64) & inside
        for sampled in rng.random((SIGNATURES, POSITIONS)):
            hashed = lengths.astype(np.uint64)
            for share in np.sort(sampled):
                hashed = scrambled(hashed ^ written[(share * 2 * lengths).astype(np.int64), everyone]) + np.uint64(1)
            yield hashed


@dataclass
class Items:
    """A benchmark's items, ready to be searched for."""

    ids: list[int]
    words: list[list[bytes]]

    def __post_init__(self):
        vocabulary = sorted({w for item in self.words for w in item})
        rng = np.random.default_rng(3)
        self.number = {w: i + 1 for i, w in enumerate(vocabulary)}
        # Number 0 stands for every word that no item has.
        self.hashes = rng.integers(1, 1 << 63, len(vocabulary) + 1, dtype=np.uint64)
        self.runs = np.zeros(1 << RUN_BITS, bool)
        for item in self.words:
            self.runs[self.run_slots(np.array([self.number[w] for w in item], np.int64))] = True
        self.lengths = np.array([len(item) for item in self.words], np.int64)
        held = np.flatnonzero(self.lengths)
        self.tables: list[dict[int, list[int]]] = []
        if len(held):
            symbols = self.hashes[[self.number[w] for item in self.words for w in item]]
            starts = np.cumsum(self.lengths) - self.lengths
            for hashed in signatures(symbols, starts[held], self.lengths[held]):
                self.tables.append({})
                for i, h in zip(held.tolist(), hashed.tolist()):
                    self.tables[-1].setdefault(h, []).append(i)

    @staticmethod
    def run_slots(numbers: np.ndarray) -> np.ndarray:
        """A slot for each run of three words; different runs may share one."""
        return (numbers[:-2] * 0x9E3779B1 + numbers[1:-1] * 0x85EBCA77 + numbers[2:] * 0xC2B2AE3D) >> 7 & ((1 << RUN_BITS) - 1)

    def windows(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts and lengths of the windows that hold enough words known to the benchmark, in bounded parts.

        A text that ends within the allowed edits of a window's end still has that window.
        """
        known = np.concatenate([[0], np.cumsum(numbers > 0)])
        runs = self.runs[self.run_slots(numbers)]
        shared = np.concatenate([[0], np.cumsum(np.pad(runs, (0, len(numbers) - len(runs))))])
        room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(numbers))
        starts, lengths, waiting = [], [], 0
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            allowed = int(EDIT_SHARE * length)
            stops = np.minimum(np.arange(length, len(numbers) + length), len(numbers))
            fits = (known[stops] - known[:-1] >= length - allowed) & (room >= length - allowed)
            if length - allowed > 2 * (allowed + 1):
                # So many words in so many untouched runs leave one of three words.
                fits &= shared[np.minimum(stops + allowed, len(numbers))] > shared[:-1]
            found = np.flatnonzero(fits)
            while len(found):
                starts.append(found[:WINDOWS_AT_ONCE - waiting])
                lengths.append(np.full(len(starts[-1]), length))
                waiting, found = waiting + len(starts[-1]), found[len(starts[-1]):]
                if waiting == WINDOWS_AT_ONCE:
                    yield np.concatenate(starts), np.concatenate(lengths)
                    starts, lengths, waiting = [], [], 0
        if waiting:
            yield np.concatenate(starts), np.concatenate(lengths)

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """(text number, item id, first word, end word, edits) of the best occurrence of each item in each text."""
        words = [words_of(t) for t in texts]
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        numbers = np.fromiter(map(self.number.get, chain.from_iterable(words), repeat(0)), np.int64, sum(map(len, words)))
        symbols = self.hashes[numbers]
        candidates: set[tuple[int, int]] = set()
        for starts, lengths in self.windows(numbers, ends):
            for table, hashed in zip(self.tables, signatures(symbols, starts, lengths)):
                known = np.sort(np.fromiter(table, np.uint64, len(table)))
                hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashed), len(known) - 1)] == hashed)
                candidates.update((k, i) for k, h in zip(starts[hit].tolist(), hashed[hit].tolist()) for i in table[h])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for start, i in sorted(candidates):
            text, length = int(np.searchsorted(ends, start, side="right")), int(self.lengths[i])
            if best.get((text, i), (1,))[0] == 0:
                continue
            allowed, begins = int(EDIT_SHARE * length), int(ends[text]) - len(words[text])
            first = max(0, start - begins - allowed)
            edits, end = edit_distance_within(self.words[i], words[text][first:start - begins + length + allowed])
            if edits <= allowed:
                best[text, i] = min(best.get((text, i), (edits, first + end)), (edits, first + end))
        return [(text, self.ids[i], max(0, end - int(self.lengths[i])), end, edits)
                for (text, i), (edits, end) in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, carry: list[str]) -> DataFrame:
    """One row per document row and benchmark item found in it.

    Returns ``carry`` columns of ``docs`` with ``item_id``, ``first_word``,
    ``end_word`` (word positions of the closest occurrence) and ``edits``. Null
    and empty texts hold nothing, and items without a word are found nowhere.
    Items of fewer than five words must occur exactly. Repeated item rows count
    once. A benchmark is a stated query set: it is sent to the tasks in passes
    of at most ``ITEMS_PER_PASS`` items.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    source = docs.select(*carry, utf8(F.col("text")).alias("_text"))
    schema = docs.select(*carry).schema.add("item_id", "long").add("first_word", "long").add("end_word", "long").add("edits", "long")
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        found = found.unionByName(source.mapInPandas(
            _searcher([r["item_id"] for r in part], [r["text"].encode() for r in part], carry), schema))
    return found


def _searcher(ids: list[int], texts: list[bytes], carry: list[str]):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = Items(ids, [words_of(t) for t in texts])
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start:start + 500]
                hits = items.find(list(rows["_text"]))
                leaks = rows.iloc[[h[0] for h in hits]][carry].reset_index(drop=True)
                yield leaks.assign(**{name: [h[k] for h in hits] for k, name in
                                      enumerate(("item_id", "first_word", "end_word", "edits"), start=1)})

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Repeated rows share their text and so their verdict; rows are told apart by
    a checksum of the text, as ids may be null or repeated.
    """
    marked = docs.withColumn("_digest", F.sha2(utf8(F.col("text")), 256))
    leaks = find_leaks(marked, benchmark, ["_digest"]).select("_digest").distinct()
    return marked.join(leaks, "_digest", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document and benchmark item found in it: where the passage lies and how many words are edited."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return find_leaks(docs, read(spark, root, "benchmark"), ["doc_id"])
