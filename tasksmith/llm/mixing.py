"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. Serving a document
moves its source's clock on by the document's words over the source's target,
so at any virtual time all sources have been served the same share of their
targets, and at time 1 the words served add up to the budget. A source smaller
than its target is queued again, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasksmith.llm.shared import read, word_count

# Sources in code-point order weigh these, over and over.
WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
# A source's shuffled queue is cut into so many slices that are summed apart,
# so that a source holding much of the corpus is spread over many tasks.
SLICES = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from one row per source (``source``, ``source_size``).

    The budget is shared by weight. No target exceeds ``max_repeats`` times the
    source's size; what such sources leave is reshared by weight among the
    others. In order of limit over weight, the level that is left after the
    sources before rises up to the last source that saturates and falls after
    it, so the common level is the greatest.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("saturates_at", F.col("source").asc_nulls_last())
    earlier, onwards = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    return (sizes
            .withColumn("weight", weight.cast("double"))
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("saturates_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, size: Column, *, seed: int = 17, weights=WEIGHTS, budget_share: float = BUDGET_SHARE,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target``, ``mix_starts`` and ``mix_copies``.

    ``mix_starts`` is the virtual time of a document's first turn in the queue
    and ``mix_copies`` how often the mix takes it, 0 to ``max_repeats``. A turn
    is taken if half of the document is served by time 1, so that rounding to
    whole documents errs as often above a target as below. Null sources form
    one source of their own; documents without words are kept once, as they
    use no budget. Equal rows may swap their places, which leaves the result
    the same.
    """
    sized = (docs.withColumn("mix_size", size)
             .withColumn("_turn", F.xxhash64(F.lit(seed), F.col("doc_id")))
             .withColumn("_slice", F.pmod("_turn", F.lit(SLICES)))
             # Never null, so that join and window can share one shuffle of the texts.
             .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))))
    slices = sized.groupBy("_source", "_slice").agg(F.sum("mix_size").alias("_slice_size"), F.max("source").alias("source"))
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(slices.groupBy("_source").agg(F.max("source").alias("source"), F.sum("_slice_size").alias("source_size")),
                             weights, budget_share, max_repeats)
    placed = (slices.drop("source").withColumn("_before", F.coalesce(F.sum("_slice_size").over(before), F.lit(0)))
              .join(targets.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))), "_source")
              .select("_source", "_slice", "_before",
                      F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target")))
    in_slice = (Window.partitionBy("_source", "_slice").orderBy("_turn", "doc_id", "mix_size")
                .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("_before") + F.coalesce(F.sum("mix_size").over(in_slice), F.lit(0))
    turn = lambda k: (start + F.lit(k) * F.col("mix_source_size") + F.col("mix_size") / 2) <= F.col("mix_target")
    copies = sum((F.when(turn(k), 1).otherwise(0) for k in range(max_repeats)), F.lit(0))
    return (sized.join(placed, ["_source", "_slice"])
            .withColumn("mix_starts", F.coalesce(F.try_divide(start.cast("double"), F.col("mix_target")), F.lit(0.0)))
            .withColumn("mix_copies", F.when(F.col("mix_size") == 0, 1).otherwise(copies))
            .drop("_turn", "_slice", "_source", "_before"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: taken documents, repeats as further rows, in queue order.

    The global sort by virtual time interleaves the sources, so any stretch of
    the result has about the target shares.
    """
    queued = mix(docs, word_count(F.col("text")))
    turns = (queued.where("mix_copies > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("mix_copies") - 1)))
             .withColumn("_time", F.col("mix_starts")
                         + F.coalesce(F.try_divide(F.col("_copy") * F.col("mix_source_size"), F.col("mix_target")), F.lit(0.0))))
    return turns.orderBy("_time", "doc_id").select(*(docs[c] for c in docs.columns))


def mixed_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words the mix takes."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return mix(docs, word_count(F.col("text"))).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
