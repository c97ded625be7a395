"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasksmith.llm.shared import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``); the root is its component's least node.

    Alternates two rewirings until the links no longer change (Kiveris et al.,
    2014): each node's larger neighbours are linked to its least neighbour, then
    its smaller ones are. Every round at least keeps the components and the
    links end as one star around each root, after a number of rounds that grows
    with the logarithm of the longest chain. Self-links are ignored.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = staged(smaller.where("a <> b").distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _mark(links: DataFrame) -> tuple:
    """Row count and order-free checksum of a link table."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
