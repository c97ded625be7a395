"""The administrator's SQL console: SELECT text over the stored tables.

The text must start with the chosen verb, ignoring case and with nothing
before it; this is an argument check, not a security boundary. The dialect
is Spark SQL. Bulk edits are the functions in :mod:`tasksmith.operators.diff`,
since Parquet tables take no UPDATE or DELETE statements.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tasksmith.sources.tables import read_tables

DEFAULT_QUERY = ("SELECT status, count(*) AS tasks, count(DISTINCT assigned_by) AS creators "
                 "FROM tasks GROUP BY status")


@dataclass
class SelectResult:
    result: DataFrame

    @property
    def row_count(self) -> int:
        return self.result.count()


def check_verb(query: str, verb: str = "SELECT") -> None:
    if not query[: len(verb)].upper() == verb.upper():
        raise ValueError(f"query must start with {verb}")


def sql_select(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> SelectResult:
    """Run a SELECT with the four stored tables visible under their names."""
    check_verb(query)
    for name, df in read_tables(spark, root).items():
        df.createOrReplaceTempView(name)
    return SelectResult(spark.sql(query))


def sql_select_result(spark: SparkSession, root: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return sql_select(spark, root, query).result


# The default administrator query in DuckDB's dialect, for checking the console.
DEFAULT_QUERY_SQL = ("SELECT status, count(*) AS tasks, count(DISTINCT assigned_by) AS creators "
                     "FROM tasks GROUP BY status")
