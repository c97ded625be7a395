"""Constraint, domain and catalog reports over the stored tables.

Parquet enforces no keys, NOT NULL or foreign keys, so these reports stand in
for the constraints the tables declare. Merges,
inserts and updates of an edited table run the same checks on their results and
refuse the whole batch when a blocking one fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasksmith import schemas
from tasksmith.sources.tables import Tables

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, rows) with the number of nulls per column, in one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, rows)")


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows whose fully non-null key occurs more than once."""
    filled = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(filled).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")))


def orphans(child: DataFrame, tasks: DataFrame) -> DataFrame:
    """Child rows whose non-null task_id names no task."""
    return child.where(F.col("task_id").isNotNull()).join(tasks.select("task_id"), "task_id", "left_anti")


def constraint_violations(t: Tables) -> DataFrame:
    parts = []
    for name in schemas.STORED_ORDER:
        df = t.get(name)
        parts.append(null_counts(df, schemas.REQUIRED[name]).select(
            F.lit(name).alias("table_name"), F.lit("null_required").alias("check"), "column_name",
            F.col("rows").cast("bigint").alias("rows"), F.lit(True).alias("blocking")))
        keys = schemas.KEYS[name]
        parts.append(duplicate_key_rows(df, keys).select(
            F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"),
            F.lit(",".join(keys)).alias("column_name"), F.col("rows").cast("bigint").alias("rows"),
            F.lit(True).alias("blocking")))
    for name in ["task_assignments", "messages"]:
        parts.append(orphans(t.get(name), t.tasks).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit("orphan").alias("check"), F.lit("task_id").alias("column_name"),
            F.col("rows").cast("bigint").alias("rows"), F.lit(False).alias("blocking")))
    return _union(parts).where(F.col("rows") > 0)


def blocking_problems(df: DataFrame, name: str) -> dict[str, int]:
    """Counts of null required values and repeated keys in one table (an action)."""
    required = schemas.REQUIRED[name]
    keys = schemas.KEYS[name]
    filled = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required],
                 F.count_if(filled).alias("_filled"),
                 F.count_distinct(*[F.col(k) for k in keys]).alias("_distinct")).first()
    problems = {f"null {c}": int(row[c]) for c in required if row[c]}
    repeated = int(row["_filled"]) - int(row["_distinct"])
    if repeated:
        problems["repeated key"] = repeated
    return problems


_DOMAIN_CHECKS = [
    ("users", "role", schemas.ROLES),
    ("tasks", "status", schemas.STATUSES),
    ("messages", "message_type", schemas.MESSAGE_TYPES),
]


def domain_violations(t: Tables) -> DataFrame:
    parts = [
        t.get(table).where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows")
        for table, col, values in _DOMAIN_CHECKS
    ]
    return _union(parts)


def orphan_rows(t: Tables) -> DataFrame:
    a = orphans(t.task_assignments, t.tasks).select(
        F.lit("task_assignments").alias("table_name"), "task_id",
        F.lit(None).cast("bigint").alias("message_id"), "assigned_to")
    m = orphans(t.messages, t.tasks).select(
        F.lit("messages").alias("table_name"), "task_id", "message_id",
        F.lit(None).cast("string").alias("assigned_to"))
    return a.unionByName(m)


def without_orphans(child: DataFrame, tasks: DataFrame) -> DataFrame:
    """The rows of ``child`` whose task exists, and those without a task."""
    return child.where("task_id IS NULL").unionByName(child.join(tasks.select("task_id"), "task_id", "left_semi"))


def username_case_collisions(users: DataFrame) -> DataFrame:
    """Names equal after trimming Unicode white space and lower-casing."""
    folded = F.lower(F.regexp_replace("username", r"(?U)^\s+|\s+$", ""))
    return (users.where(F.col("username").isNotNull())
            .groupBy(folded.alias("folded_name"))
            .agg(F.sort_array(F.collect_list("username")).alias("usernames"),
                 F.count(F.lit(1)).alias("accounts"))
            .where(F.col("accounts") >= 2))


def table_row_counts(t: Tables) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name, df in t.items()])


def declared_columns(spark: SparkSession) -> DataFrame:
    """The declared schemas as rows: one per column of the four tables."""
    rows = []
    for name in schemas.STORED_ORDER:
        for pos, field in enumerate(schemas.STORED[name].fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString(),
                         "Yes" if field.name in schemas.KEYS[name] else "No",
                         "Yes" if field.name in schemas.NULLABLE.get(name, []) else "No"))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
        T.StructField("primary_key", T.StringType()), T.StructField("nullable", T.StringType())])
    return spark.createDataFrame(rows, schema)


def table_profile(t: Tables) -> DataFrame:
    spark = t.users.sparkSession
    return declared_columns(spark).join(table_row_counts(t), "table_name")


CONSTRAINT_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'users' AS table_name, 'null_required' AS "check", 'username' AS column_name,
         count(*) FILTER (WHERE username IS NULL) AS rows FROM users
  UNION ALL SELECT 'users', 'null_required', 'password', count(*) FILTER (WHERE password IS NULL) FROM users
  UNION ALL SELECT 'users', 'null_required', 'role', count(*) FILTER (WHERE role IS NULL) FROM users
  UNION ALL SELECT 'tasks', 'null_required', 'task_id', count(*) FILTER (WHERE task_id IS NULL) FROM tasks
  UNION ALL SELECT 'tasks', 'null_required', 'title', count(*) FILTER (WHERE title IS NULL) FROM tasks
  UNION ALL SELECT 'tasks', 'null_required', 'description', count(*) FILTER (WHERE description IS NULL) FROM tasks
  UNION ALL SELECT 'tasks', 'null_required', 'assigned_by', count(*) FILTER (WHERE assigned_by IS NULL) FROM tasks
  UNION ALL SELECT 'tasks', 'null_required', 'due_date', count(*) FILTER (WHERE due_date IS NULL) FROM tasks
  UNION ALL SELECT 'tasks', 'null_required', 'status', count(*) FILTER (WHERE status IS NULL) FROM tasks
  UNION ALL SELECT 'tasks', 'null_required', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM tasks
  UNION ALL SELECT 'task_assignments', 'null_required', 'task_id', count(*) FILTER (WHERE task_id IS NULL)
    FROM task_assignments
  UNION ALL SELECT 'task_assignments', 'null_required', 'assigned_to', count(*) FILTER (WHERE assigned_to IS NULL)
    FROM task_assignments
  UNION ALL SELECT 'messages', 'null_required', 'message_id', count(*) FILTER (WHERE message_id IS NULL) FROM messages
  UNION ALL SELECT 'messages', 'null_required', 'sender', count(*) FILTER (WHERE sender IS NULL) FROM messages
  UNION ALL SELECT 'messages', 'null_required', 'message', count(*) FILTER (WHERE message IS NULL) FROM messages
  UNION ALL SELECT 'messages', 'null_required', 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM messages
  UNION ALL SELECT 'users', 'duplicate_key', 'username', coalesce(sum(n), 0) FROM
    (SELECT count(*) n FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
  UNION ALL SELECT 'tasks', 'duplicate_key', 'task_id', coalesce(sum(n), 0) FROM
    (SELECT count(*) n FROM tasks WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1)
  UNION ALL SELECT 'task_assignments', 'duplicate_key', 'task_id,assigned_to', coalesce(sum(n), 0) FROM
    (SELECT count(*) n FROM task_assignments WHERE task_id IS NOT NULL AND assigned_to IS NOT NULL
     GROUP BY task_id, assigned_to HAVING count(*) > 1)
  UNION ALL SELECT 'messages', 'duplicate_key', 'message_id', coalesce(sum(n), 0) FROM
    (SELECT count(*) n FROM messages WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1)
  UNION ALL SELECT 'task_assignments', 'orphan', 'task_id', count(*) FROM task_assignments a
    WHERE a.task_id IS NOT NULL AND a.task_id NOT IN (SELECT task_id FROM tasks WHERE task_id IS NOT NULL)
  UNION ALL SELECT 'messages', 'orphan', 'task_id', count(*) FROM messages m
    WHERE m.task_id IS NOT NULL AND m.task_id NOT IN (SELECT task_id FROM tasks WHERE task_id IS NOT NULL)
)
SELECT table_name, "check", column_name, CAST(rows AS BIGINT) AS rows, "check" <> 'orphan' AS blocking
FROM v WHERE rows > 0
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, 'role' AS column_name, role AS value, CAST(count(*) AS BIGINT) AS rows FROM users
WHERE role IS NOT NULL AND role NOT IN ('boss', 'member', 'database') GROUP BY role
UNION ALL
SELECT 'tasks', 'status', status, CAST(count(*) AS BIGINT) FROM tasks
WHERE status IS NOT NULL AND status NOT IN ('pending', 'in_progress', 'completed', 'followup_needed') GROUP BY status
UNION ALL
SELECT 'messages', 'message_type', message_type, CAST(count(*) AS BIGINT) FROM messages
WHERE message_type IS NOT NULL AND message_type NOT IN ('user', 'system') GROUP BY message_type
"""

ORPHAN_ROWS_SQL = """
SELECT 'task_assignments' AS table_name, task_id, CAST(NULL AS BIGINT) AS message_id, assigned_to
FROM task_assignments WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM tasks)
UNION ALL
SELECT 'messages', task_id, message_id, CAST(NULL AS VARCHAR)
FROM messages WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT task_id FROM tasks)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'task_assignments', count(*) FROM task_assignments
UNION ALL SELECT 'messages', count(*) FROM messages
"""

USERNAME_CASE_COLLISIONS_SQL = r"""
SELECT folded_name, list(username ORDER BY username) AS usernames, CAST(count(*) AS BIGINT) AS accounts
FROM (SELECT username,
             lower(regexp_replace(username, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS folded_name
      FROM users WHERE username IS NOT NULL)
GROUP BY folded_name HAVING count(*) >= 2
"""

TABLE_PROFILE_SQL = """
WITH cols(table_name, column_name, position, data_type, primary_key, nullable) AS (VALUES
  ('users', 'username', 1, 'string', 'Yes', 'No'), ('users', 'password', 2, 'string', 'No', 'No'),
  ('users', 'role', 3, 'string', 'No', 'No'),
  ('tasks', 'task_id', 1, 'bigint', 'Yes', 'No'), ('tasks', 'title', 2, 'string', 'No', 'No'),
  ('tasks', 'description', 3, 'string', 'No', 'No'), ('tasks', 'assigned_by', 4, 'string', 'No', 'No'),
  ('tasks', 'due_date', 5, 'date', 'No', 'No'), ('tasks', 'status', 6, 'string', 'No', 'No'),
  ('tasks', 'created_at', 7, 'timestamp_ntz', 'No', 'No'),
  ('task_assignments', 'task_id', 1, 'bigint', 'Yes', 'No'),
  ('task_assignments', 'assigned_to', 2, 'string', 'Yes', 'No'),
  ('messages', 'message_id', 1, 'bigint', 'Yes', 'No'), ('messages', 'task_id', 2, 'bigint', 'No', 'Yes'),
  ('messages', 'sender', 3, 'string', 'No', 'No'), ('messages', 'message', 4, 'string', 'No', 'No'),
  ('messages', 'timestamp', 5, 'timestamp_ntz', 'No', 'No'), ('messages', 'message_type', 6, 'string', 'No', 'Yes')
), counts AS (
  SELECT 'users' AS table_name, count(*) AS row_count FROM users
  UNION ALL SELECT 'tasks', count(*) FROM tasks
  UNION ALL SELECT 'task_assignments', count(*) FROM task_assignments
  UNION ALL SELECT 'messages', count(*) FROM messages
)
SELECT c.table_name, c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type, c.primary_key, c.nullable,
       CAST(n.row_count AS BIGINT) AS row_count
FROM cols c JOIN counts n ON n.table_name = c.table_name
"""
