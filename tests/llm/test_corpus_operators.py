"""Operators that compare or order documents, against brute force on small rows and awkward ones."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tasksmith.llm import components, decontamination, mixing, sharding, simhash

VOCABULARY = [f"word{i}" for i in range(400)]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, component_id int, shard string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact and near copies, repeated rows, nulls, empty and long texts."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(150)]
    for _ in range(60):
        words = rng.choice(texts[:20]).split()
        if rng.random() < 0.6:
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
        texts.append(" ".join(words))
    texts += [None, "", "  ", None, "ONE two", "one TWO", sentence(rng, 20_000)]
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), len(t or ""), 1, "x")
           for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, "no id at all", None, None, None, None, None), (None, "no id at all", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT)


def simple_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("tile", [3, 2048])
def test_near_duplicates_equal_brute_force(docs, rows, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    prints = [simple_fingerprint(r[1]) for r in rows]
    root = groups(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 3)
    least = defaultdict(list)
    for row, p in zip(rows, prints):
        least[root[p]].append(row[0])
    expected = Counter((row[0], p, min((i for i in least[root[p]] if i is not None), default=None)) for row, p in zip(rows, prints))
    got = simhash.link_documents(docs.select("doc_id", F.col("text").alias("_text"))).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in got) == expected


def test_one_document_of_each_group_stays(docs, rows):
    prints = {simple_fingerprint(r[1]) for r in rows}
    root = groups(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    kept = simhash.deduplicated(docs)
    assert kept.columns == docs.columns
    assert Counter(root[simple_fingerprint(r["text"])] for r in kept.collect()) == Counter(set(root.values()))
    assert simhash.deduplicated(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_blocks():
    text = " ".join(f"w{i % 97}" for i in range(3000)).encode()
    whole = text.split()
    for overlap in (0, 2):
        blocks = list(simhash.word_blocks(text, overlap, 100))
        assert len(blocks) > 10 and blocks[0] + [w for b in blocks[1:] for w in b[overlap:]] == whole


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, **{i: 200 for i in range(200, 203)}}


def edit_distance(pattern, text):
    last = [0] * (len(text) + 1)
    for i, a in enumerate(pattern):
        row = [i + 1]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[-1] + 1))
        last = row
    return min(last)


def test_edit_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(500):
        pattern, text = [[rng.choice("abc") for _ in range(rng.randint(low, 12))] for low in (1, 0)]
        assert decontamination.edit_distance_within(pattern, text)[0] == edit_distance(pattern, text)


def test_windows_of_long_texts_come_in_bounded_parts(monkeypatch):
    rng = random.Random(2)
    items = [decontamination.words_of(sentence(rng, n).encode()) for n in (12, 12, 20)]
    search = decontamination.Items([0, 1, 2], items)
    text = b" ".join(word for item in items for word in item)
    expected = search.find([text, b"", b" ".join([text] * 30)])
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 7)
    numbers = np.array([search.number[w] for w in text.split()] * 30)
    sizes = [len(starts) for starts, lengths in search.windows(numbers, np.array([len(numbers)]))]
    assert max(sizes) == 7 and set(sizes[:-1]) == {7} and len(sizes) > 50
    assert search.find([text, b"", b" ".join([text] * 30)]) == expected and {(0, i) for i in range(3)} <= {f[:2] for f in expected}


def test_benchmark_passages_are_found_at_target_recall():
    rng = random.Random(2)
    items = [sentence(rng, rng.randint(12, 60)) for _ in range(100)]
    search = decontamination.Items(list(range(100)), [decontamination.words_of(t.encode()) for t in items])
    texts = []
    for item in items:
        words = item.split()
        for _ in range(int(decontamination.EDIT_SHARE * len(words))):
            at = rng.randrange(len(words))
            rng.choice([lambda: words.__setitem__(at, "changed"), lambda: words.insert(at, "more"), lambda: words.pop(at)])()
        texts.append(f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}".encode())
    found = {(text, item) for text, item, *_ in search.find(texts)}
    assert sum((i, i) in found for i in range(100)) >= 100 * decontamination.RECALL
    assert all(a == b for a, b in found)


def test_leaks_in_awkward_documents(spark, docs, rows):
    passages = [rows[0][1] + " and then some more words here", rows[30][1].upper() + "!", None, "", "..."]
    benchmark = spark.createDataFrame([(i, t, 5) for i, t in enumerate(passages)], "item_id long, text string, edits int")
    marked = docs.withColumn("text", F.when(F.col("doc_id") == 5, F.concat(F.lit("Start. "), F.lit(passages[0]), F.lit(" End"))).otherwise(F.col("text")))
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(marked, benchmark, ["doc_id"]).collect()}
    assert {(5, 0), (30, 1)} <= got
    clean = decontamination.without_leaks(marked, benchmark)
    assert clean.columns == docs.columns and not {5, 30} & {r["doc_id"] for r in clean.collect()}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_source_targets_share_what_small_sources_leave(spark):
    sizes = {"a": 100, "b": 1000, "c": 50, "d": 0, None: 400}
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, budget = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), 1.5 * sum(sizes.values())
    full: set = set()
    while True:
        level = (budget - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and level * w > 2 * sizes[s]}
        if not more:
            break
        full |= more
    assert got == pytest.approx({s: 2 * sizes[s] if s in full else level * w for s, w in weights.items()})


def test_mix_meets_targets_and_repeats_itself(docs):
    size = F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long")
    first, second = ([tuple(r) for r in mixing.mix(docs, size).select("doc_id", "source", "mix_size", "mix_copies", "mix_target").collect()]
                     for _ in range(2))
    assert Counter(first) == Counter(second) and len(first) == docs.count()
    taken, target, longest = Counter(), {}, Counter()
    for _, source, words, copies, goal in first:
        assert 0 <= copies <= 2
        taken[source] += words * copies
        target[source] = goal
        longest[source] = max(longest[source], words)
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in target)


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > docs.count() / 2
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits,dimensions", [(3, 2), (2, 3), (3, 3)])
def test_hilbert_curve_visits_every_cell_by_single_steps(bits, dimensions):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij")).reshape(dimensions, -1)
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(1 << bits * dimensions))
    assert (np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(axis=0) == 1).all()


def test_shards_hold_equally_many_rows(docs):
    slots = defaultdict(list)
    for r in sharding.shard(docs.drop("shard"), shards=7).collect():
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard(docs.limit(0)).count() == 0


def test_files_cover_runs_of_the_curve(spark, docs, tmp_path):
    sharded = sharding.shard(docs.drop("shard"), shards=7)
    sharding.in_curve_order(sharded).write.option("maxRecordsPerFile", 20).parquet(f"{tmp_path}/out")
    files = defaultdict(list)
    for r in spark.read.parquet(f"{tmp_path}/out").select("shard", "slot", F.input_file_name().alias("file")).collect():
        files[r["file"]].append((r["shard"], r["slot"]))
    runs = sorted((min(places), max(places)) for places in files.values())
    assert len(runs) > 7 and all(last < first for (_, last), (first, _) in zip(runs, runs[1:]))
    assert sum(map(len, files.values())) == docs.count()
