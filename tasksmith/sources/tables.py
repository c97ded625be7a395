"""Reading the stored tables and the request feeds.

A storage root holds one Parquet table per name, at ``{root}/{name}.parquet``
(a single file or a folder of part files). Every read states the declared
schema, so no inference pass runs and a column of the wrong type fails fast.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.sources.files import names_in, read_commit_info, read_text

# Folder of a store that names its versions, the newest last.
POINTERS = "_current"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def current_root(spark: SparkSession, store_root: str) -> str:
    """The folder of a store's newest version."""
    path = f"{store_root.rstrip('/')}/{POINTERS}"
    names = names_in(spark, path)
    if not names:
        raise FileNotFoundError(f"no pointer under {path}")
    return read_text(spark, f"{path}/{names[-1]}").strip()


def version_info(spark: SparkSession, root: str) -> dict:
    """What a store's newest version says about itself; nothing for a plain folder of tables."""
    try:
        return read_commit_info(spark, current_root(spark, root))
    except FileNotFoundError:
        return {}


def stored_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that hold a store's table now: as last published, or else the one under the root itself.

    A table that later versions only added rows to lies in several.
    """
    paths = version_info(spark, root).get("tables", {}).get(name, table_path(root, name))
    return [paths] if isinstance(paths, str) else paths


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table, as last published, with its declared schema."""
    return spark.read.schema(schemas.ALL_SCHEMAS[name]).parquet(*stored_paths(spark, root, name))


@dataclass(frozen=True)
class Tables:
    """The four stored tables as one value; write jobs return a new one."""

    users: DataFrame
    tasks: DataFrame
    task_assignments: DataFrame
    messages: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return replace(self, **{name: df})

    def items(self):
        return [(name, self.get(name)) for name in schemas.STORED_ORDER]


def read_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(**{name: read_table(spark, root, name) for name in schemas.STORED_ORDER})


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per request_id.

    Feeds are delivered at least once, and a re-delivered row repeats its
    request exactly, so any copy may stand for the request. Rows without an id
    or time are not requests and are left out (see ``ingest_request_feeds``).
    """
    return (feed.where(F.col("request_id").isNotNull() & F.col("requested_at").isNotNull())
            .dropDuplicates(["request_id"]))


def read_requests(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A request feed as distinct requests."""
    return distinct_requests(read_table(spark, root, name))
