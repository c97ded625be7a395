"""Spelling groups, vector clusters and repeated passages, against brute force on small rows and awkward ones."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tasksmith.llm import clustering, repeated_passages, spelling

DOCUMENT = "doc_id long, text string, word string, kept_text string, n long"


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared passages, loops, copies, repeated rows and ids, nulls, empty and long texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(15, 60))] for _ in range(6)]
    texts = []
    for _ in range(120):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 80))]
        for passage in rng.sample(passages, rng.choice([0, 0, 1, 2])):
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 5):]
        texts.append("  ".join(words))
    texts += [texts[3], texts[4] + "\n" + texts[4], "so it goes " * 40, None, "", " \n", "One ONE ×one, \x1cone  one",
              " ".join(rng.choice(vocabulary) for _ in range(30_000)) + " " + " ".join(passages[0]), "x" * 50_000]
    out = [(i, t, "clash", "clash", 1) for i, t in enumerate(texts)]
    return out + [out[0], out[0], (5, texts[8], None, None, None), (None, texts[9], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


def plain_repeats(rows, window: int) -> dict:
    """Unique ids only: words kept when every window is looked up in a set of all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                gone[at:at + window] = [True] * window
            seen.add(key)
        out[doc] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()
    return out


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 0])
def test_repeated_passages_match_a_set_of_windows(spark, rows, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "BUCKET", repeated_passages.BUCKET if common else 30)
    unique = [(r[0], r[1]) for r in rows[:-5]]
    docs = spark.createDataFrame(unique, "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.without_repeats(docs).collect()}
    assert got == plain_repeats(unique, repeated_passages.WINDOW)
    assert sum(n > 0 for _, n, _ in got.values()) > 30


def test_repeated_rows_and_missing_ids_keep_their_rows(docs, rows):
    got = repeated_passages.without_repeats(docs).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    # Rows equal in id and text are one document, which is no repeat of itself.
    assert {r["n_removed"] for r in got if r["doc_id"] == 0} == {plain_repeats([(0, rows[0][1])], 20)[0][1]}
    # A text without an id comes last, so its copy with an id stays and this one goes.
    assert sorted((r["n_words"] == r["n_removed"]) for r in got if r["doc_id"] is None and r["n_words"]) == [True]


def test_repeated_passages_of_no_documents(docs):
    assert repeated_passages.without_repeats(docs.limit(0)).collect() == []


def plain_forms(counts: dict[str, int]) -> dict:
    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(b) - len(a) > 1 or a == b:
            return False
        return any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))

    forms, number = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        number[word] = len(others)
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = forms[word], root, n, number[word], counts.get(forms[word])
    return out


@pytest.mark.parametrize("block", [spelling.BLOCK, 25])
def test_spelling_forms_match_all_pairs(spark, block):
    rng = random.Random(3)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(5, 9))) for _ in range(150)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "naïve", "naive", "naives", "z" * 3000, "z" * 3001}
    counts = {w: rng.choice([3, 3, 4, 6, 9, 20, 50]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r[1:]) for r in spelling.with_forms(table, block=block).collect()}
    assert got == plain_forms(counts)


def test_word_counts_match_a_plain_count(docs, rows):
    counts: Counter[str] = Counter()
    for doc, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            drawn = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            counts[run if drawn % 97 else run[:drawn % len(run)] + run[drawn % len(run) + 1:]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == want
    assert spelling.with_forms(spelling.word_counts(docs.limit(0))).collect() == []


def test_nearest_centroid_matches_all_distances():
    rng = np.random.default_rng(5)
    for spread in (2, 50, 1 << 26):
        points, centroids = rng.integers(-spread, spread, (400, 64)), rng.integers(-spread, spread, (16, 64))
        centroids[9] = centroids[4]
        number, distance = clustering.nearest(points, centroids)
        every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_match_a_plain_loop(spark):
    rng = np.random.default_rng(6)
    usable = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(90, 8)).repeat(1, axis=0))]
    usable += [usable[0], (None, [0.5] * 8), (1, [0.25] * 8)]
    odd = [(200, None), (201, [1.0] * 7), (202, [1.0] * 7 + [None]), (203, [float("nan")] * 8), (204, [float("inf")] * 8), (205, []),
           (206, [1e30] * 8)]
    vectors = spark.createDataFrame([(*r, "clash") for r in usable + odd], "vec_id long, embedding array<double>, point string")
    points = [(i, np.floor(np.array(v) * 64).astype(int)) for i, v in usable]
    order = sorted(points, key=lambda p: (hashlib.sha256(("1" if p[0] is None else f"1:{p[0]}").encode()).hexdigest(), p[1].tolist()))
    centroids = np.array([p for _, p in order[:5]])
    everything = np.array([p for _, p in points])
    for _ in range(3):
        number = ((everything[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([everything[number == c].sum(axis=0) // max(1, (number == c).sum()) if (number == c).any() else centroids[c]
                              for c in range(5)])
    every = ((everything[:, None] - centroids[None]) ** 2).sum(axis=2)
    got, final = clustering.clustered(vectors, dims=8, clusters=5)
    assert (final == centroids).all()
    want = Counter(zip([i for i, _ in points], every.argmin(axis=1).tolist(), every.min(axis=1).tolist()))
    assert Counter(tuple(r) for r in got.collect()) == want
    assert clustering.clustered(vectors.limit(0))[0].collect() == []
    assert clustering.clustered(vectors, dims=8, clusters=500)[0].count() == len(usable)
