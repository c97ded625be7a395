"""Status history read back from the audit messages in task threads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.functions import columns as X
from tasksmith.operators.ranking import sequence_within, with_next


def transitions(messages: DataFrame) -> DataFrame:
    """(message_id, task_id, changed_at, from_status, to_status) per audit message."""
    old, new = X.audit_transition("message")
    return (messages.where(F.col("task_id").isNotNull() & (F.col("sender") == schemas.SYSTEM_SENDER))
            .select("message_id", "task_id", F.col("timestamp").alias("changed_at"),
                    old.alias("from_status"), new.alias("to_status"))
            .where(F.col("from_status").isNotNull()))


def status_history(messages: DataFrame) -> DataFrame:
    """Every status transition, numbered per task by (changed_at, message_id)."""
    return sequence_within(transitions(messages), ["task_id"], ["changed_at", "message_id"])


def status_transition_counts(messages: DataFrame) -> DataFrame:
    return (transitions(messages).groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("task_id").alias("tasks")))


def task_status_as_of(tasks: DataFrame, messages: DataFrame, at: dt.datetime) -> DataFrame:
    """Each task's status at ``at`` (zone-less), from its audit trail.

    The last transition at or before ``at`` gives its new status; failing
    that, the first later transition gives its old status; failing both, the
    stored status stands.
    """
    # From ISO text, so no time zone (of this process or the session) applies.
    t = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    per_task = transitions(messages).groupBy("task_id").agg(
        F.max(F.when(F.col("changed_at") <= t, F.struct("changed_at", "message_id", "to_status"))).alias("b"),
        F.min(F.when(F.col("changed_at") > t, F.struct("changed_at", "message_id", "from_status"))).alias("a"))
    return (tasks.where(F.col("created_at") <= t).select("task_id", "status")
            .join(per_task, "task_id", "left")
            .select("task_id",
                    F.coalesce(F.col("b.to_status"), F.col("a.from_status"), F.col("status")).alias("status_at"),
                    F.when(F.col("b").isNotNull(), F.lit("audit_before"))
                    .when(F.col("a").isNotNull(), F.lit("audit_after"))
                    .otherwise(F.lit("stored")).alias("source")))


def time_in_status(tasks: DataFrame, messages: DataFrame, at: dt.datetime) -> DataFrame:
    """Seconds that each task spent in each status from its creation to ``at``, by its audit trail.

    A transition's new status holds until the next transition. Before the first
    one the task has that transition's old status, and without any its stored
    one. Only stretches longer than zero count.
    """
    until = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    trail = transitions(messages).select("message_id", "task_id", "changed_at", "from_status", "to_status")
    chained = with_next(trail, ["task_id"], ["changed_at", "message_id"], "changed_at", "next_at")
    born = tasks.where(F.col("created_at") < until).select("task_id", "created_at", "status")
    held = (chained.join(born, "task_id")
            .select("task_id", F.col("to_status").alias("status"), F.greatest("changed_at", "created_at").alias("since"),
                    F.least(F.coalesce("next_at", until), until).alias("till")))
    first = trail.groupBy("task_id").agg(F.min(F.struct("changed_at", "message_id", "from_status")).alias("first"))
    before = born.join(first, "task_id", "left").select(
        "task_id", F.coalesce("first.from_status", "status").alias("status"), F.col("created_at").alias("since"),
        F.least(F.coalesce("first.changed_at", until), until).alias("till"))
    micros = F.expr("timestampdiff(MICROSECOND, since, till)")
    return (held.unionByName(before).where("till > since").groupBy("task_id", "status")
            .agg((F.sum(micros) / F.lit(1_000_000.0)).alias("seconds")))


def audit_trail_gaps(tasks: DataFrame, messages: DataFrame) -> DataFrame:
    """Places where a task's trail from ``pending`` to its stored status is broken.

    Each known status (the old one of a change, or the stored one at the end) is
    matched with the status reached by then, by task and position.
    """
    trail = status_history(messages).join(tasks.select("task_id"), "task_id", "left_semi")
    ends = (tasks.select("task_id", "status").join(trail.groupBy("task_id").agg(F.count("*").alias("changes")), "task_id", "left")
            .select("task_id", (F.coalesce("changes", F.lit(0)) + 1).alias("seq"), F.col("status").alias("found_status"),
                    F.lit(None).cast("timestamp_ntz").alias("before_at")))
    found = trail.select("task_id", "seq", F.col("from_status").alias("found_status"), F.col("changed_at").alias("before_at")).unionByName(ends)
    reached = trail.select("task_id", (F.col("seq") + 1).alias("seq"), F.col("to_status").alias("expected_status"),
                           F.col("changed_at").alias("after_at")).unionByName(
        tasks.select("task_id", F.lit(1).cast("bigint").alias("seq"), F.lit("pending").alias("expected_status"), F.col("created_at").alias("after_at")))
    return (found.join(reached, ["task_id", "seq"]).where(~F.col("expected_status").eqNullSafe(F.col("found_status")))
            .select("task_id", "seq", "expected_status", "found_status", "after_at", "before_at"))


_TRANSITIONS_SQL = """
WITH a AS (
  SELECT message_id, task_id, timestamp AS changed_at,
         substr(message, 42) AS rest, strpos(substr(message, 42), ' to ') AS pos
  FROM messages
  WHERE task_id IS NOT NULL AND sender = 'System'
    AND starts_with(message, 'System updated: Task status changed from ')
), tr AS (
  SELECT message_id, task_id, changed_at, substr(rest, 1, pos - 1) AS from_status, substr(rest, pos + 4) AS to_status
  FROM a WHERE pos > 1 AND length(substr(rest, pos + 4)) > 0
)
"""

STATUS_HISTORY_SQL = _TRANSITIONS_SQL + """
SELECT message_id, task_id, changed_at, from_status, to_status,
       CAST(row_number() OVER (PARTITION BY task_id ORDER BY changed_at, message_id) AS BIGINT) AS seq
FROM tr
"""

STATUS_TRANSITION_COUNTS_SQL = _TRANSITIONS_SQL + """
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT task_id) AS BIGINT) AS tasks
FROM tr GROUP BY from_status, to_status
"""

# The as-of moment used by the registered report; both sides use the same one.
AS_OF_DEFAULT = dt.datetime(2026, 7, 1, 0, 0, 0)

TASK_STATUS_AS_OF_SQL = _TRANSITIONS_SQL + """
, b AS (SELECT task_id, arg_max(to_status, (changed_at, message_id)) AS s FROM tr
        WHERE changed_at <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY task_id)
, af AS (SELECT task_id, arg_min(from_status, (changed_at, message_id)) AS s FROM tr
         WHERE changed_at > TIMESTAMP '2026-07-01 00:00:00' GROUP BY task_id)
SELECT t.task_id, coalesce(b.s, af.s, t.status) AS status_at,
       CASE WHEN b.task_id IS NOT NULL THEN 'audit_before' WHEN af.task_id IS NOT NULL THEN 'audit_after'
            ELSE 'stored' END AS source
FROM tasks t LEFT JOIN b ON b.task_id = t.task_id LEFT JOIN af ON af.task_id = t.task_id
WHERE t.created_at <= TIMESTAMP '2026-07-01 00:00:00'
"""

# The moment up to which the registered report counts.
TIME_IN_STATUS_UNTIL = dt.datetime(2026, 12, 31, 0, 0, 0)

# Every moment at which a task's status can change starts a stretch, whose status is looked up for that moment.
TIME_IN_STATUS_SQL = _TRANSITIONS_SQL + """
, born AS (SELECT * FROM tasks WHERE created_at < TIMESTAMP '2026-12-31 00:00:00')
, cuts AS (
  SELECT task_id, created_at AS since FROM born
  UNION
  SELECT tr.task_id, tr.changed_at FROM tr JOIN born b ON b.task_id = tr.task_id
  WHERE tr.changed_at > b.created_at AND tr.changed_at < TIMESTAMP '2026-12-31 00:00:00'
), spans AS (
  SELECT task_id, since,
         coalesce(lead(since) OVER (PARTITION BY task_id ORDER BY since), TIMESTAMP '2026-12-31 00:00:00') AS till
  FROM cuts
), last_before AS (
  SELECT s.task_id, s.since, arg_max(tr.to_status, (tr.changed_at, tr.message_id)) AS status
  FROM spans s JOIN tr ON tr.task_id = s.task_id AND tr.changed_at <= s.since GROUP BY s.task_id, s.since
), first_after AS (
  SELECT s.task_id, s.since, arg_min(tr.from_status, (tr.changed_at, tr.message_id)) AS status
  FROM spans s JOIN tr ON tr.task_id = s.task_id AND tr.changed_at > s.since GROUP BY s.task_id, s.since
)
SELECT s.task_id, coalesce(l.status, f.status, b.status) AS status,
       CAST(sum(epoch_us(s.till) - epoch_us(s.since)) AS DOUBLE) / 1000000.0 AS seconds
FROM spans s JOIN born b ON b.task_id = s.task_id
LEFT JOIN last_before l ON l.task_id = s.task_id AND l.since = s.since
LEFT JOIN first_after f ON f.task_id = s.task_id AND f.since = s.since
GROUP BY s.task_id, 2
"""

AUDIT_TRAIL_GAPS_SQL = _TRANSITIONS_SQL + """
, steps AS (
  SELECT task_id, changed_at AS moment, message_id, from_status AS found, to_status AS reached, 0 AS final FROM tr
  WHERE task_id IN (SELECT task_id FROM tasks)
  UNION ALL SELECT task_id, NULL, NULL, status, NULL, 1 FROM tasks
), ordered AS (
  SELECT s.task_id, row_number() OVER w AS seq, coalesce(lag(reached) OVER w, 'pending') AS expected_status, found AS found_status,
         coalesce(lag(moment) OVER w, t.created_at) AS after_at, moment AS before_at
  FROM steps s JOIN tasks t ON t.task_id = s.task_id WINDOW w AS (PARTITION BY s.task_id ORDER BY final, moment, message_id)
)
SELECT * FROM ordered WHERE expected_status <> found_status
"""
