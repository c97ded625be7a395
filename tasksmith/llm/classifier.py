"""Quality classifier: a small convolutional network over the bytes of whole documents.

Learned filters slide over the UTF-8 bytes. Their responses are max-pooled in
overlapping chunks that together cover the document; the chunks' pooled
responses are combined by their least, mean and greatest value, and a logistic
layer turns those into one probability. A filter thus says what the best match
in a chunk looks like: symbol runs and shouting raise some filters, and text
that repeats itself leaves most filters low in some chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm.shared import fold_remainder, read, utf8

FILTERS = 16
WIDTH = 6
# A chunk is two neighbouring blocks, so chunks overlap by half.
BLOCK = 256
# Bound of the training sample: so many documents of each label, none longer.
SAMPLE_PER_LABEL = 1500
SAMPLE_MAX_BYTES = 32_768
EPOCHS = 12
FOLDS = 5
THRESHOLD = 0.3
# Bytes scored at a time, which bounds memory on very long texts.
STRETCH = 1 << 16


@dataclass
class ByteNetwork:
    """``filters[offset, byte]`` holds what a byte at an offset adds to each filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: float

    def responses(self, data: np.ndarray, positions: int) -> np.ndarray:
        index = data.astype(np.intp)
        out, part = np.tile(self.bias, (positions, 1)), np.empty((positions, FILTERS), np.float32)
        for offset, table in enumerate(self.filters):
            out += np.take(table, index[offset:offset + positions], axis=0, out=part, mode="clip")
        return out

    def pooled(self, text: bytes) -> np.ndarray:
        """Greatest response of each filter in each chunk of a text."""
        blocks = max(1, -(-len(text) // BLOCK))
        data = np.zeros(blocks * BLOCK + WIDTH - 1, np.uint8)
        data[:len(text)] = np.frombuffer(text, np.uint8)
        tops = np.vstack([
            _block_tops(self.responses(data[start:start + STRETCH + WIDTH - 1], min(STRETCH, blocks * BLOCK - start)))
            for start in range(0, blocks * BLOCK, STRETCH)])
        return tops if blocks == 1 else np.maximum(tops[:-1], tops[1:])

    def score(self, text: bytes) -> float:
        chunks = np.maximum(self.pooled(text), 0)
        features = np.concatenate([chunks.min(axis=0), chunks.mean(axis=0), chunks.max(axis=0)])
        return float(1 / (1 + np.exp(-np.clip(features @ self.weights + self.intercept, -30, 30))))


def _block_tops(responses: np.ndarray) -> np.ndarray:
    """Greatest response per block and filter, by halving, which is several times faster than a reduction."""
    tops = responses.reshape(-1, BLOCK, FILTERS)
    while tops.shape[1] > 1:
        half = tops.shape[1] // 2
        tops = np.maximum(tops[:, :half], tops[:, half:])
    return tops[:, 0]


def train(texts: list[bytes], labels: list[int], prior: float, seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam on one document at a time's exact gradient, in small batches.

    ``prior`` is the share of label 1 among all labelled rows; the sample may
    hold the labels in other shares. With one label missing, every text scores
    the prior.
    """
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      np.zeros(3 * FILTERS), float(np.log((prior + 1e-3) / (1 - prior + 1e-3))))
    if len(set(labels)) < 2:
        return net
    net.weights = rng.normal(0, 0.1, 3 * FILTERS)
    net.intercept = 0.0
    slots = [net.filters, net.bias, net.weights, np.zeros(1)]
    first, second = [np.zeros_like(s) for s in slots], [np.zeros_like(s) for s in slots]
    step, batch = 0, 32
    for epoch in range(EPOCHS):
        rate = 0.02 * (1 - epoch / EPOCHS) + 0.001
        for chosen in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            grads = [np.zeros_like(s) for s in slots]
            for i in chosen:
                _add_gradient(net, texts[i], labels[i], grads, 1 / len(chosen))
            step += 1
            for slot, grad, m, v in zip(slots, grads, first, second):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                slot -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
            net.intercept = float(slots[3][0])
    share = sum(labels) / len(labels)
    net.intercept += float(np.log(prior / (1 - prior)) - np.log(share / (1 - share)))
    return net


def _add_gradient(net: ByteNetwork, text: bytes, label: int, grads: list[np.ndarray], scale: float) -> None:
    """Gradient of the logistic loss; only each block's best matches receive any of the filters' part."""
    blocks = max(1, -(-len(text) // BLOCK))
    data = np.zeros(blocks * BLOCK + WIDTH - 1, np.uint8)
    data[:len(text)] = np.frombuffer(text, np.uint8)
    shaped = net.responses(data, blocks * BLOCK).reshape(blocks, BLOCK, FILTERS)
    at, lanes = shaped.argmax(axis=1), np.arange(FILTERS)
    tops = np.take_along_axis(shaped, at[:, None, :], axis=1)[:, 0]
    at = at + np.arange(blocks)[:, None] * BLOCK
    if blocks > 1:
        later = tops[1:] > tops[:-1]
        tops, at = np.where(later, tops[1:], tops[:-1]), np.where(later, at[1:], at[:-1])
    chunks = np.maximum(tops, 0)
    low, high = chunks.argmin(axis=0), chunks.argmax(axis=0)
    features = np.concatenate([chunks[low, lanes], chunks.mean(axis=0), chunks[high, lanes]])
    error = scale * (1 / (1 + np.exp(-np.clip(features @ net.weights + net.intercept, -30, 30))) - label)
    grads[2] += error * features
    grads[3] += error
    least, mean, most = error * net.weights.reshape(3, FILTERS)
    back = np.tile(mean / len(chunks), (len(chunks), 1))
    back[low, lanes] += least
    back[high, lanes] += most
    back *= tops > 0
    grads[1] += back.sum(axis=0)
    for offset in range(WIDTH):
        np.add.at(grads[0][offset], (data[at + offset], lanes[None, :]), back)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit on a bounded sample of labelled documents: ``doc_id, text`` and ``doc_id, quality``.

    Ids with null or contradicting labels are left out. The sample takes the
    documents whose hashed id is least, so reruns agree; its bound is
    ``SAMPLE_PER_LABEL`` documents of each label, of ``SAMPLE_MAX_BYTES`` each.
    """
    agreed = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other").drop("other"))
    counts = {r["quality"]: r["count"] for r in agreed.groupBy("quality").count().collect()}
    def sample(label: int) -> DataFrame:
        return agreed.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL)

    # The sample's ids are at most twice SAMPLE_PER_LABEL rows.
    rows = (docs.join(F.broadcast(sample(0).unionByName(sample(1))), "doc_id")
            .where(F.octet_length("text") <= SAMPLE_MAX_BYTES)
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality"))
            .orderBy("doc_id").collect())
    prior = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    return train([r["text"].encode() for r in rows], [r["quality"] for r in rows], prior)


def quality_score(net: ByteNetwork, text: Column) -> Column:
    """Probability that a text's label is 1, from all of its bytes; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(map(net.score, texts), dtype="float64")

    return score(utf8(text))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out`` and ``quality_score``.

    One document in ``FOLDS`` is held out by a checksum of its id: its label is
    never learned from. An empty label table gives every text the same score.
    """
    remainder = fold_remainder(F.col("doc_id"), FOLDS)
    net = train_on_labels(docs.select("doc_id", "text").where(remainder != 0), labels.where(remainder != 0))
    return docs.withColumns({"held_out": remainder == 0, "quality_score": quality_score(net, F.col("text"))})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out of training, its score and the predicted label."""
    scored = scored_documents(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "labels"))
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
