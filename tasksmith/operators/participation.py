"""Who takes part in which tasks, and what waits for them there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.operators.ranking import sequence_within, with_next
from tasksmith.sources.tables import Tables


def task_participants_by_user(t: Tables) -> DataFrame:
    """One row per name and existing task that it takes part in: as creator, as assignee or by writing.

    Sender ``System`` marks generated messages, so that name never takes part by writing.
    """
    no, none = F.lit(False), F.lit(0).cast("bigint")
    writers = (t.messages.where(F.col("sender") != schemas.SYSTEM_SENDER).groupBy("task_id", F.col("sender").alias("username"))
               .agg(F.count("*").alias("messages")))
    parts = [
        t.tasks.select("task_id", F.col("assigned_by").alias("username"), F.lit(True).alias("is_creator"), no.alias("is_assignee"),
                       none.alias("messages")),
        t.task_assignments.select("task_id", F.col("assigned_to").alias("username"), no.alias("is_creator"), F.lit(True).alias("is_assignee"),
                                  none.alias("messages")),
        writers.select("task_id", "username", no.alias("is_creator"), no.alias("is_assignee"), "messages"),
    ]
    return (reduce(DataFrame.unionByName, parts).where(F.col("username").isNotNull()).groupBy("username", "task_id")
            .agg(F.bool_or("is_creator").alias("is_creator"), F.bool_or("is_assignee").alias("is_assignee"), F.sum("messages").alias("messages"))
            .join(t.tasks.select("task_id"), "task_id", "left_semi")
            .select("username", "task_id", "is_creator", "is_assignee", "messages"))


def reply_inbox(t: Tables) -> DataFrame:
    """Threads that hold messages written since a participant last wrote there.

    What waits is the length of the thread less the position of the
    participant's last message, so a long thread is never paired with each of
    its participants. Generated messages do not count.
    """
    thread = t.messages.where(F.col("task_id").isNotNull() & (F.col("sender") != schemas.SYSTEM_SENDER)).select(
        "message_id", "task_id", "sender", "timestamp")
    order = ["timestamp", "message_id"]
    placed = sequence_within(with_next(thread, ["task_id"], order, "timestamp", "next_at"), ["task_id"], order)
    own = placed.groupBy("task_id", F.col("sender").alias("username")).agg(F.max(F.struct("seq", "next_at")).alias("own"))
    whole = thread.groupBy("task_id").agg(F.count("*").alias("total"), F.min("timestamp").alias("first_at"),
                                          F.max(F.struct("timestamp", "message_id", "sender")).alias("last"))
    return (task_participants_by_user(t).select("username", "task_id").join(own, ["task_id", "username"], "left").join(whole, "task_id")
            .withColumn("waiting", F.col("total") - F.coalesce("own.seq", F.lit(0))).where("waiting > 0")
            .select("username", "task_id", "waiting", F.coalesce("own.next_at", "first_at").alias("first_waiting_at"),
                    F.col("last.timestamp").alias("last_waiting_at"), F.col("last.sender").alias("last_sender")))


TASK_PARTICIPANTS_BY_USER_SQL = """
WITH p AS (
  SELECT task_id, assigned_by AS username FROM tasks
  UNION SELECT task_id, assigned_to FROM task_assignments
  UNION SELECT task_id, sender FROM messages WHERE sender <> 'System'
)
SELECT username, task_id,
       EXISTS (SELECT 1 FROM tasks t WHERE t.task_id = p.task_id AND t.assigned_by = p.username) AS is_creator,
       EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = p.task_id AND a.assigned_to = p.username) AS is_assignee,
       (SELECT count(*) FROM messages m WHERE m.task_id = p.task_id AND m.sender = p.username AND m.sender <> 'System') AS messages
FROM p WHERE username IS NOT NULL AND task_id IN (SELECT task_id FROM tasks)
"""

REPLY_INBOX_SQL = """
WITH p AS (
  SELECT task_id, assigned_by AS username FROM tasks
  UNION SELECT task_id, assigned_to FROM task_assignments
  UNION SELECT task_id, sender FROM messages WHERE sender <> 'System'
), m AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY timestamp, message_id) AS pos FROM messages WHERE sender <> 'System'
), own AS (SELECT task_id, sender, max(pos) AS pos FROM m GROUP BY task_id, sender)
SELECT p.username, p.task_id, count(*) AS waiting, arg_min(m.timestamp, m.pos) AS first_waiting_at,
       arg_max(m.timestamp, m.pos) AS last_waiting_at, arg_max(m.sender, m.pos) AS last_sender
FROM p LEFT JOIN own ON own.task_id = p.task_id AND own.sender = p.username
JOIN m ON m.task_id = p.task_id AND m.pos > coalesce(own.pos, 0)
WHERE p.username IS NOT NULL AND p.task_id IN (SELECT task_id FROM tasks)
GROUP BY p.username, p.task_id
"""
