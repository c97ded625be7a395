"""Hand-written edge tables and comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt

from tasksmith import schemas
from tasksmith.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


DIGEST_ABC = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"

# Small invented tables (all names, texts and the shared password "abc" are
# made up for the test) covering the awkward cases: a comma inside a name, a
# user literally named System, an unknown status, tied creation times, an
# unassigned task, an orphan assignment and an orphan message.
EDGE_USERS = [(name, DIGEST_ABC, role) for name, role in [
    ("ada", "boss"), ("bo", "member"), ("cy", "member"), ("di", "member"),
    ("e,f", "member"), ("System", "member"), ("ops", "database")]]

EDGE_TASKS = [
    (1, "Plan", "text", "ada", dt.date(2024, 2, 1), "pending", ts("2024-01-01T00:00:00")),
    (2, "Ship", "text", "bo", dt.date(2024, 2, 1), "in_progress", ts("2024-01-02T09:00:00.500000")),
    (3, "Note", "text", "bo", dt.date(2024, 2, 1), "completed", ts("2024-01-03T09:00:00")),
    (4, "Lost", "text", "bo", dt.date(2024, 2, 1), "followup_needed", ts("2024-01-03T09:00:00")),
    (5, "Odd", "text", "ada", dt.date(2024, 2, 1), "blocked", ts("2024-01-04T09:00:00")),
]

EDGE_ASSIGNMENTS = [(1, "bo"), (1, "cy"), (2, "cy"), (2, "e,f"), (3, "bo"), (5, "cy"), (99, "bo")]

EDGE_MESSAGES = [
    (1, 1, "ada", "second", ts("2024-01-01T12:00:00.250000"), "user"),
    (2, 1, "bo", "first", ts("2024-01-01T00:05:00"), "user"),
    (3, 1, "System", "a person", ts("2024-01-01T12:00:00.250000"), "user"),
    (4, 2, "System", "System updated: Task status changed from pending to in_progress",
     ts("2024-01-02T10:00:00"), "system"),
    (5, 3, "System", "System updated: Task self-assigned by bo", ts("2024-01-03T09:00:01"), "system"),
    (6, 99, "cy", "orphan", ts("2024-01-05T09:00:00"), None),
]


def edge_tables(spark) -> Tables:
    return Tables(
        users=spark.createDataFrame(EDGE_USERS, schemas.USERS),
        tasks=spark.createDataFrame(EDGE_TASKS, schemas.TASKS),
        task_assignments=spark.createDataFrame(EDGE_ASSIGNMENTS, schemas.TASK_ASSIGNMENTS),
        messages=spark.createDataFrame(EDGE_MESSAGES, schemas.MESSAGES),
    )


def requests(spark, feed: str, rows: list[tuple]):
    """A request feed from (request_id, requested_at text, ...) tuples."""
    fixed = [(r[0], ts(r[1]), *r[2:]) for r in rows]
    return spark.createDataFrame(fixed, schemas.FEEDS[feed])


def plain(rows, *cols):
    return [tuple(r[c] for c in cols) for r in rows]


def normalize(value):
    """Plain, order-free comparable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    return value


def spark_rows(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


def duckdb_rows(root, sql: str):
    import duckdb

    con = duckdb.connect()
    for path in sorted(root.glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return sorted((normalize(r) for r in con.execute(sql).fetchall()), key=repr)
