"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard ``documents``.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run`` writes
every stage's result as Parquet to the shared folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.llm import classifier, decontamination, mixing, sharding, simhash
from tasksmith.llm.shared import read, staged


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, does not reject."""
    scored = classifier.scored_documents(docs, read(spark, root, "labels"))
    return scored.where(F.col("quality_score") >= classifier.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.deduplicated(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_leaks(docs, read(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of sources at their target weights, repeats included, in training order."""
    return mixing.mixed_documents(docs)


def shard_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its shard and its slot in the shard, in that order."""
    return sharding.in_curve_order(sharding.shard(docs))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The sharded training corpus made from ``documents``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
