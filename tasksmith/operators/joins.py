"""The joins and per-task aggregates the boards are built from, as standalone jobs.

Left joins of ``tasks`` to a child table are written as an inner join plus the
tasks without children (an anti join). Adaptive execution can split a hot key
on either side of an inner join, but never on the non-preserved side of an
outer join, and here the hot side is the child table (the company-wide task's
messages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasksmith.operators.boards import visible_assignments as _visible
from tasksmith.sources.tables import Tables


def team_members(users: DataFrame) -> DataFrame:
    """Usernames whose role is exactly ``member``."""
    return users.where(F.col("role") == "member").select("username")


def user_directory(users: DataFrame) -> DataFrame:
    """Every account's name, stored digest and role."""
    return users.select("username", "password", "role")


def _left_by_parts(tasks: DataFrame, child: DataFrame, child_cols: list[str]) -> DataFrame:
    """``tasks`` left-joined to ``child`` on task_id, as inner join plus childless tasks."""
    matched = tasks.join(child, "task_id")
    # The right side of an anti join is never split, so a hot task's rows are reduced to one before it.
    alone = tasks.join(child.select("task_id").distinct(), "task_id", "left_anti")
    for c in child_cols:
        alone = alone.withColumn(c, F.lit(None).cast(child.schema[c].dataType))
    return matched.unionByName(alone)


def assigned_tasks(t: Tables) -> DataFrame:
    """Tasks joined to their assignment rows; tasks without assignments drop out."""
    return t.tasks.join(t.task_assignments, "task_id")


def tasks_with_assignments(t: Tables) -> DataFrame:
    """Every task with each of its assignment rows; an unassigned task keeps one row."""
    return _left_by_parts(t.tasks, t.task_assignments, ["assigned_to"])


def tasks_with_messages(t: Tables) -> DataFrame:
    """Every task with each message of its thread; a task without messages keeps one row."""
    child = t.messages.where(F.col("task_id").isNotNull()).select(
        "task_id", "message_id", "sender", "message", F.col("timestamp"), "message_type")
    return _left_by_parts(t.tasks.select("task_id", "title", "status"), child,
                          ["message_id", "sender", "message", "timestamp", "message_type"])


def visible_assignments(t: Tables) -> DataFrame:
    """(viewer, task_id, assigned_to, visible_rows): what each viewer's board shows of a task."""
    return _visible(t)


def assignees_per_task(assignments: DataFrame) -> DataFrame:
    """Distinct non-null assignees per task: a sorted list and its comma-joined text."""
    return (assignments.groupBy("task_id")
            .agg(F.sort_array(F.collect_set("assigned_to")).alias("assignees"))
            .select("task_id", "assignees", F.array_join("assignees", ",").alias("assignees_text")))


def message_counts(t: Tables) -> DataFrame:
    """Per task: assignment rows, thread length and the joined count the app reports.

    The joined count is what counting message ids over the assignments x
    messages join gives: max(assignment rows, 1) x thread length.
    """
    a = t.task_assignments.groupBy("task_id").agg(F.count(F.lit(1)).alias("assignment_rows"))
    m = (t.messages.where(F.col("task_id").isNotNull()).groupBy("task_id")
         .agg(F.count(F.lit(1)).alias("thread_length")))
    rows = F.coalesce(F.col("assignment_rows"), F.lit(0))
    length = F.coalesce(F.col("thread_length"), F.lit(0))
    return (t.tasks.select("task_id").join(a, "task_id", "left").join(m, "task_id", "left")
            .select("task_id", rows.alias("assignment_rows"), length.alias("thread_length"),
                    (F.greatest(rows, F.lit(1)) * length).alias("message_count")))


def username_exists(users: DataFrame, names: DataFrame) -> DataFrame:
    """Split candidate names (column ``username``) into taken and free, exactly as written."""
    stored = users.select("username").distinct().withColumn("taken", F.lit(True))
    return (names.select("username").where(F.col("username").isNotNull()).distinct()
            .join(stored, "username", "left")
            .select("username", F.coalesce("taken", F.lit(False)).alias("taken")))


TEAM_MEMBERS_SQL = "SELECT username FROM users WHERE role = 'member'"

USER_DIRECTORY_SQL = "SELECT username, password, role FROM users"

ASSIGNED_TASKS_SQL = """
SELECT t.task_id, t.title, t.description, t.assigned_by, t.due_date, t.status, t.created_at, a.assigned_to
FROM tasks t JOIN task_assignments a ON a.task_id = t.task_id
"""

TASKS_WITH_ASSIGNMENTS_SQL = """
SELECT t.task_id, t.title, t.description, t.assigned_by, t.due_date, t.status, t.created_at, a.assigned_to
FROM tasks t LEFT JOIN task_assignments a ON a.task_id = t.task_id
"""

TASKS_WITH_MESSAGES_SQL = """
SELECT t.task_id, t.title, t.status, m.message_id, m.sender, m.message, m.timestamp, m.message_type
FROM tasks t LEFT JOIN messages m ON m.task_id = t.task_id
"""

ASSIGNEES_PER_TASK_SQL = """
SELECT task_id, coalesce(list(DISTINCT assigned_to ORDER BY assigned_to) FILTER (WHERE assigned_to IS NOT NULL), [])
         AS assignees,
       coalesce(string_agg(DISTINCT assigned_to, ',' ORDER BY assigned_to), '') AS assignees_text
FROM task_assignments GROUP BY task_id
"""

MESSAGE_COUNTS_SQL = """
SELECT t.task_id,
       CAST((SELECT count(*) FROM task_assignments a WHERE a.task_id = t.task_id) AS BIGINT) AS assignment_rows,
       CAST((SELECT count(*) FROM messages m WHERE m.task_id = t.task_id) AS BIGINT) AS thread_length,
       CAST((SELECT count(m.message_id) FROM tasks t2 LEFT JOIN task_assignments a ON a.task_id = t2.task_id
             JOIN messages m ON m.task_id = t2.task_id WHERE t2.task_id = t.task_id) AS BIGINT) AS message_count
FROM tasks t
"""

USERNAME_EXISTS_SQL = """
SELECT DISTINCT s.username, s.username IN (SELECT username FROM users) AS taken
FROM signup_requests s WHERE s.username IS NOT NULL
"""

VISIBLE_ASSIGNMENTS_SQL = """
WITH j AS (
  SELECT t.task_id, a.assigned_to, t.assigned_by FROM tasks t JOIN task_assignments a ON a.task_id = t.task_id
), v AS (
  SELECT assigned_to AS viewer, task_id, assigned_to FROM j WHERE assigned_to IS NOT NULL
  UNION ALL
  SELECT assigned_by, task_id, assigned_to FROM j
  WHERE assigned_by IS NOT NULL AND assigned_to IS DISTINCT FROM assigned_by
)
SELECT viewer, task_id,
       coalesce(list(DISTINCT assigned_to ORDER BY assigned_to) FILTER (WHERE assigned_to IS NOT NULL), [])
         AS assigned_to,
       CAST(count(*) AS BIGINT) AS visible_rows
FROM v GROUP BY viewer, task_id
"""
