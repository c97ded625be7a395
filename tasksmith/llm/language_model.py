"""Score texts with a word n-gram backoff model, read as an automaton from left to right.

A state stands for the last one or two words, the root for none. Where training
texts went on with a word, the state has an arc for it, with the probability

    (times the word followed + MASS * probability at the shorter state) / (times anything followed + MASS).

For any other word a failure arc leads to the shorter state, at the price of
MASS / (times anything followed + MASS). The root knows every word, and gives an
unseen one the share of half an occurrence. So after any state the chances of
all words, one unseen word included, add up to one.

The model grows with the corpus and is nowhere held whole. Texts are dealt into
blocks. Each block sends out the hashes of its n-grams, sorted, packed and cut by
hash ranges, and gets back how often training texts have each. From these counts
it builds the part of the automaton that its own texts can reach, and walks them
through it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import fold_remainder, read, utf8

# Weight of the shorter state's opinion, in occurrences; chosen by the scores of held-out texts.
MASS = 40.0
FOLDS, HELD_OUT = 5, 1
# Bytes of text in a block and n-grams in a hash range; either fills a task's memory with a few hundred MB at most.
BLOCK_BYTES = 8 << 20
RANGE_GRAMS = 3_000_000
# N-grams are known by hashes of so many bits; shorter ones pack better, and two that share a hash share their counts.
HASH_BITS = 52
# Words of a long text that are read in one go; its pieces are read side by side.
PIECE = 64
# Distinct words that a task counts before it passes them on.
COUNTED = 500_000
RESULTS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words, then one empty token for the end."""
    return [*text.lower().split(), b""]


def numbered_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens, the end first, the number of each token of ``texts`` among them, and how many each text has.

    The tokens are those of :func:`tokens`, found for all texts at once.
    """
    # Only ASCII letters and white space matter here, so it does no harm if other bytes are no valid text.
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_binary()).cast(pa.large_string(), safe=False)))
    flat = split.flatten().cast(pa.large_binary())
    # White space at either side of a text leaves an empty piece there.
    word = pc.binary_length(flat).to_numpy() > 0
    coded = pa.concat_arrays([pa.array([b""], pa.large_binary()), flat]).dictionary_encode()
    sizes = np.bincount(pc.list_parent_indices(split).to_numpy()[word], minlength=len(texts)) + 1
    found = np.zeros(sizes.sum(), np.int64)
    inside = np.ones(len(found), bool)
    inside[np.cumsum(sizes) - 1] = False
    found[inside] = coded.indices.to_numpy()[1:][word]
    return coded.dictionary.to_numpy(zero_copy_only=False), found, sizes


def word_keys(words: Iterable[bytes]) -> np.ndarray:
    """64-bit hashes that stand for words."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def word_counts(texts: DataFrame) -> DataFrame:
    """``key`` and count ``n`` of every word of ``texts`` (``data``), ends included."""

    def table(words: Counter) -> pd.DataFrame:
        return pd.DataFrame({"key": word_keys(list(words)).view(np.int64), "n": np.fromiter(words.values(), np.int64, len(words))})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch["data"]:
                words.update(tokens(text))
                if len(words) > COUNTED:
                    yield table(words)
                    words.clear()
        yield table(words)

    return texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed; small ones and sorted ones (as differences) take little."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.int64)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and where among them each value is.

    Values of at least 0 are sorted with their positions packed into the same
    number, which takes a third of the time of sorting positions by value.
    """
    room = len(values).bit_length()
    # Bits that do not fit are left out of the sort; where that leaves a wrong order, the slow way follows.
    cut = max(int(values.max(initial=0)).bit_length() + room - 64, 0)
    packed = values.astype(np.uint64) >> np.uint64(cut) << np.uint64(room) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << room) - 1)).astype(np.int64)
    ranked = values[order]
    if cut and (ranked[1:] < ranked[:-1]).any():
        return np.unique(values, return_inverse=True)
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    places = np.empty(len(values), np.int64)
    places[order] = np.cumsum(new) - 1
    return ranked[new], places


class Grams:
    """The distinct words, pairs and triples of a block of texts.

    An end before each text stands for its start. ``words``, ``pairs`` and
    ``triples`` give the n-gram that ends at each token. ``known`` holds the
    sorted hashes that n-grams go by outside the block, and ``places`` where in
    it those of each length are.
    """

    def __init__(self, texts: list[bytes]):
        vocabulary, self.words, self.sizes = numbered_tokens(texts)
        keys, self.end = word_keys(vocabulary), 0
        self.starts = np.cumsum(self.sizes) - self.sizes
        first = np.zeros(len(self.words), bool)
        first[self.starts] = True
        self.before = np.where(first, self.end, np.roll(self.words, 1))
        pair, self.pairs = numbered(self.before * len(keys) + self.words)
        # The first word of a text has one word before it, so its triple is left out.
        self.triples = np.full(len(self.words), -1)
        triple, self.triples[~first] = numbered(np.roll(self.pairs, 1)[~first] * len(keys) + self.words[~first])
        self.vocabulary, self.pair, self.triple = len(keys), pair, triple
        long = _joined(keys[pair // len(keys)], keys[pair % len(keys)])
        longer = _joined(long[triple // len(keys)], keys[triple % len(keys)])
        hashes = np.concatenate([keys, long, longer]) >> np.uint64(64 - HASH_BITS)
        self.known, place = numbered(hashes)
        self.places = np.split(place, [len(keys), len(keys) + len(pair)])
        # The pair that each triple ends with.
        self.rest = np.empty(len(triple), np.int64)
        self.rest[self.triples[~first]] = self.pairs[~first]

    def learned(self, learns: np.ndarray) -> np.ndarray:
        """How often the texts marked in ``learns`` have each hash in ``known``."""
        taught = np.repeat(learns, self.sizes)
        counts = np.zeros(len(self.known), np.int64)
        for grams, places in zip((self.words, self.pairs, self.triples), self.places):
            np.add.at(counts, places, np.bincount(grams[taught & (grams >= 0)], minlength=len(places)))
        return counts


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit hashes of n-grams, from those of their beginnings and last words."""
    mixed = (left ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = ((mixed ^ mixed >> np.uint64(29)) + right) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(32)


class Automaton:
    """States, arcs and failure arcs that the texts of a block can reach.

    State 0 is the root; then come the words and then the pairs of the block.
    Arcs are found by hashing: the walk asks for them in no order, and a search
    of the sorted ones would wait for memory at each of its steps.
    """

    def __init__(self, grams: Grams, counts: np.ndarray, divisor: float):
        words, pairs, triples = (counts[places] for places in grams.places)
        size = self.size = grams.vocabulary
        of_word, of_pair = 1 + np.arange(size), 1 + size + np.arange(len(pairs))
        context, last = grams.pair // size, grams.pair % size
        start, word, rest = grams.triple // size, grams.triple % size, grams.rest
        chance = (words + 0.5) / divisor
        pair_chance = (pairs + MASS * chance[last]) / (words[context] + MASS)
        triple_chance = (triples + MASS * pair_chance[rest]) / (pairs[start] + MASS)
        seen, seen3 = pairs > 0, triples > 0
        self.arcs = pd.Index(np.concatenate([np.arange(size), of_word[context][seen] * size + last[seen],
                                             of_pair[start][seen3] * size + word[seen3]]))
        self.target = np.concatenate([of_word, of_pair[seen], of_pair[rest][seen3]])
        self.gain = np.log10(np.concatenate([chance, pair_chance[seen], triple_chance[seen3]]))
        self.shorter = np.concatenate([np.zeros(1 + size, np.int64), of_word[last]])
        self.price = np.log10(np.concatenate([[1.0], MASS / (words + MASS), MASS / (pairs + MASS)]))

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each state goes with a word, by failure arcs if need be, and the log10 probability of that."""
        state, total = state.copy(), np.zeros(len(state))
        waits = np.arange(len(state))
        while len(waits):
            arc = self.arcs.get_indexer(state[waits] * self.size + word[waits])
            found = arc >= 0
            total[waits[found]] += self.gain[arc[found]]
            state[waits[found]] = self.target[arc[found]]
            waits = waits[~found]
            total[waits] += self.price[state[waits]]
            state[waits] = self.shorter[state[waits]]
        return state, total


def walked(grams: Grams, automaton: Automaton) -> np.ndarray:
    """The log10 probability of each text: all are read together, one word a step.

    Long texts are read in pieces. A piece first takes in the two words before
    it, without counting them, which leads to the state that the text is in there.
    """
    pieces = -(-grams.sizes // PIECE)
    text = np.repeat(np.arange(len(pieces)), pieces)
    start = grams.starts[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    stop = np.minimum(start + PIECE, (grams.starts + grams.sizes)[text])
    at, score = np.maximum(start - 2, grams.starts[text]), np.zeros(len(text))
    state = np.full(len(text), 1 + grams.end)
    # A piece within a text starts from the root.
    state[at > grams.starts[text]] = 0
    reads = np.arange(len(text))
    while len(reads):
        state[reads], gained = automaton.step(state[reads], grams.words[at[reads]])
        score[reads] += np.where(at[reads] >= start[reads], gained, 0.0)
        at[reads] += 1
        reads = reads[at[reads] < stop[reads]]
    return np.bincount(text, score, len(pieces))


def scored(docs: DataFrame, learns: Column) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``, learned from rows where ``learns`` is true.

    ``text`` is dropped, and so are columns of ``docs`` named like a result.
    Null texts count as empty and have one token, their end. Without training
    texts both scores are 0. Repeated rows stay, and each counts.
    """
    names = [c for c in docs.columns if c not in ["text", *RESULTS]]
    body = utf8(F.col("text"))
    marked = docs.select(*names, F.coalesce(learns, F.lit(False)).alias("_learns"), body.alias("_data"))
    total, distinct = word_counts(marked.where("_learns").select(F.col("_data").alias("data"))).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = marked.agg(F.coalesce(F.sum(F.octet_length("_data") + 1), F.lit(0))).first()[0]
    divisor = total + 0.5 * (distinct + 1)
    blocks = size // BLOCK_BYTES + 1
    # A token takes about seven bytes and ends three n-grams.
    ranges = size * 3 // 7 // RANGE_GRAMS + 1
    plain = [c for c, kind in docs.dtypes if c in names and "map" not in kind and "variant" not in kind]
    dealt = marked.withColumn("_block", F.pmod(F.xxhash64(*plain, "_data"), F.lit(blocks)))

    def sent(table: pa.Table) -> pa.Table:
        grams = Grams(table.column("_data").to_pylist())
        counts = grams.learned(table.column("_learns").to_numpy())
        cuts = np.searchsorted(grams.known, _edges(ranges))
        rows = [(r, pack(np.diff(grams.known[a:b], prepend=np.uint64(0))), pack(counts[a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        part, hashes, uses = zip(*rows)
        return pa.table({"block": pa.array([table.column("_block")[0].as_py()] * len(rows), pa.int64()), "part": pa.array(part, pa.int64()),
                         "hashes": pa.array(hashes, pa.binary()), "counts": pa.array(uses, pa.binary())})

    def added(table: pa.Table) -> pa.Table:
        runs = [np.cumsum(unpack(h)) for h in table.column("hashes").to_pylist()]
        _, gram = np.unique(np.concatenate(runs), return_inverse=True)
        # Counts stay below 2 ** 53, where floating-point sums are exact.
        sums = np.bincount(gram, np.concatenate([unpack(c) for c in table.column("counts").to_pylist()])).astype(np.int64)[gram]
        back = [pack(run) for run in np.split(sums, np.cumsum([len(r) for r in runs])[:-1])]
        return pa.table({"block": table.column("block"), "part": table.column("part"), "counts": pa.array(back, pa.binary())})

    def walk(texts: pa.Table, counted: pa.Table) -> pa.Table:
        grams = Grams(texts.column("_data").to_pylist())
        parts = sorted(zip(counted.column("part").to_pylist(), counted.column("counts").to_pylist()))
        counts = np.concatenate([unpack(c) for _, c in parts])
        uses = counts[grams.places[0]][grams.words]
        base = np.add.reduceat(np.log10((uses + 0.5) / divisor), grams.starts)
        score = walked(grams, Automaton(grams, counts, divisor)) if total else np.zeros(len(base))
        results = [grams.sizes, np.add.reduceat((uses > 0).astype(np.int64), grams.starts), np.full(len(base), total), base if total else score, score]
        return pa.table([*(texts.column(n) for n in names), *map(pa.array, results)], [*names, *RESULTS])

    counted = (dealt.groupBy("_block").applyInArrow(sent, "block long, part long, hashes binary, counts binary")
               .groupBy("part").applyInArrow(added, "block long, part long, counts binary"))
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names]
    schema = ", ".join([*fields, "n_tokens long, n_known long, train_tokens long, base_score double, score double"])
    return dealt.groupBy("_block").cogroup(counted.groupBy("block")).applyInArrow(walk, schema)


def _edges(ranges: int) -> np.ndarray:
    """Where each range of hashes starts, and the end of the last one."""
    return np.array([(r << HASH_BITS) // ranges for r in range(ranges + 1)], np.uint64)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its baseline and model scores, learned from the documents that are not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = fold_remainder(F.col("doc_id"), FOLDS) == HELD_OUT
    return scored(docs.withColumn("held_out", held_out), ~held_out).select("doc_id", "held_out", *RESULTS)
