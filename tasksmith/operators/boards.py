"""Task boards, threads and cards: what each viewer sees.

Child tables are aggregated per task *before* they meet ``tasks``, so a task
with many assignees and a long thread never builds the assignees x messages
product that a plain three-way join would; the per-task partial aggregates
also keep a hot task from landing in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.functions import columns as X
from tasksmith.operators.ranking import sequence_within
from tasksmith.sources.tables import Tables


def _empty_names():
    return F.array().cast("array<string>")


BOARD_COLUMNS = ["task_id", "title", "description", "assigned_by", "assigned_to", "due_date",
                 "status", "created_at", "message_count", "thread_length"]


def thread_lengths(messages: DataFrame) -> DataFrame:
    """(task_id, thread_length) for every task id that has messages."""
    return (messages.where(F.col("task_id").isNotNull())
            .groupBy("task_id").agg(F.count(F.lit(1)).alias("thread_length")))


def boss_task_board(t: Tables) -> DataFrame:
    """Every task with its sorted assignees, the joined-count and true thread length.

    ``message_count`` reproduces the app's count over the assignments x
    messages join, ``max(a, 1) * thread_length``; ``thread_length`` is the true
    size. A task without assignees gets an empty list.
    """
    per_task = (t.task_assignments.groupBy("task_id")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.sort_array(F.collect_set("assigned_to")).alias("assigned_to")))
    length = F.coalesce(F.col("thread_length"), F.lit(0))
    board = (t.tasks.join(per_task, "task_id", "left")
             .join(thread_lengths(t.messages), "task_id", "left")
             .withColumn("assigned_to", F.coalesce("assigned_to", _empty_names()))
             .withColumn("message_count", (F.greatest(F.coalesce("_rows", F.lit(0)), F.lit(1)) * length)
                         .cast("bigint"))
             .withColumn("thread_length", length.cast("bigint")))
    return board.select(*BOARD_COLUMNS).orderBy(F.col("created_at").desc(), F.col("task_id").desc())


def visible_assignments(t: Tables) -> DataFrame:
    """(viewer, task_id, assigned_to, visible_rows) for every viewer at once.

    A joined (task, assignee) row is visible to its assignee and to the task's
    creator. Instead of a join on ``assignee = v OR creator = v`` (a nested
    loop), each joined row is exploded into its one or two viewers.
    """
    joined = t.task_assignments.join(t.tasks.select("task_id", "assigned_by"), "task_id")
    viewers = F.explode(F.array_distinct(F.array("assigned_to", "assigned_by")))
    return (joined.select("task_id", "assigned_to", viewers.alias("viewer"))
            .where(F.col("viewer").isNotNull())
            .groupBy("viewer", "task_id")
            .agg(F.sort_array(F.collect_set("assigned_to")).alias("assigned_to"),
                 F.count(F.lit(1)).alias("visible_rows")))


def member_task_board(t: Tables, viewer: str | None = None) -> DataFrame:
    """Per viewer, the tasks they created or are assigned to (``None``: all viewers)."""
    vis = visible_assignments(t)
    if viewer is not None:
        vis = vis.where(F.col("viewer") == viewer)
    length = F.coalesce(F.col("thread_length"), F.lit(0))
    board = (vis.join(t.tasks, "task_id")
             .join(thread_lengths(t.messages), "task_id", "left")
             .withColumn("message_count", (F.col("visible_rows") * length).cast("bigint"))
             .withColumn("thread_length", length.cast("bigint")))
    return (board.select("viewer", *BOARD_COLUMNS)
            .orderBy("viewer", F.col("created_at").desc(), F.col("task_id").desc()))


def task_thread(messages: DataFrame) -> DataFrame:
    """Every message with a task, numbered in reading order within its task.

    Order is timestamp, then message_id. Numbering runs on the three narrow
    columns (skew-safe, see :func:`sequence_within`) and is joined back to the
    full rows by message id, so long bodies are shuffled only once.
    """
    threaded = messages.where(F.col("task_id").isNotNull())
    return (sequence_within(threaded, ["task_id"], ["timestamp", "message_id"])
            .select(*schemas.MESSAGES.fieldNames(), "seq"))


def thread_pages(messages: DataFrame, page_size: int = 50) -> DataFrame:
    """Threads cut into pages of ``page_size`` messages in reading order."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered = sequence_within(messages.where(F.col("task_id").isNotNull()),
                               ["task_id"], ["timestamp", "message_id"])
    item = F.struct("seq", "message_id", "sender", "message", "timestamp", "message_type")
    pages = (numbered.withColumn("page", F.floor((F.col("seq") - 1) / page_size).cast("bigint") + 1)
             .groupBy("task_id", "page")
             .agg(F.min("seq").alias("first_seq"), F.sort_array(F.collect_list(item)).alias("_items")))
    shown = F.transform("_items", lambda m: F.struct(
        m["message_id"].alias("message_id"), m["sender"].alias("sender"), m["message"].alias("message"),
        m["timestamp"].alias("timestamp"), m["message_type"].alias("message_type")))
    return pages.select("task_id", "page", "first_seq", shown.alias("messages"))


def task_cards(t: Tables) -> DataFrame:
    """Each member-board row as a card: status label, category and classified thread.

    A card holds its task's whole thread, so card size follows thread length;
    :func:`thread_pages` serves very long threads in bounded pieces.
    """
    vis = visible_assignments(t).select("viewer", "task_id")
    item = F.struct("timestamp", "message_id", "sender", "message")
    threads = (t.messages.where(F.col("task_id").isNotNull()).groupBy("task_id")
               .agg(F.sort_array(F.collect_list(item)).alias("_thread")))
    cards = (vis.join(t.tasks.select("task_id", "title", "status"), "task_id")
             .join(threads, "task_id", "left"))

    def card_item(m):
        kind = X.message_kind(m["sender"], F.col("viewer"))
        return F.struct(
            m["message_id"].alias("message_id"),
            F.when(kind == "system", F.lit(None).cast("string")).otherwise(m["sender"]).alias("shown_sender"),
            m["message"].alias("body"),
            kind.alias("kind"),
            X.display_time(m["timestamp"]).alias("shown_at"))

    empty = F.array().cast("array<struct<timestamp:timestamp_ntz,message_id:bigint,sender:string,message:string>>")
    return cards.select(
        "viewer", "task_id", "title",
        X.status_label("status").alias("status_label"),
        X.status_category("status").alias("status_category"),
        F.transform(F.coalesce("_thread", empty), card_item).alias("thread"))


def member_profile(t: Tables) -> DataFrame:
    """Team overview: every member with initial, board tasks and counters.

    One join of assignments to tasks feeds both parts: exploded into viewers
    it gives each member's board tasks, and grouped by assignee it gives the
    counters (assignments to existing tasks, as ``user_task_stats`` counts).
    """
    members = t.users.where(F.col("role") == "member").select("username")
    joined = t.task_assignments.join(
        t.tasks.select("task_id", "assigned_by", "title", "status", "created_at"), "task_id")
    viewers = F.explode(F.array_distinct(F.array("assigned_to", "assigned_by")))
    item = F.struct("created_at", "task_id", "title", X.status_label("status").alias("status_label"))
    board = (joined.select(viewers.alias("username"), "task_id", "title", "status", "created_at")
             .join(members, "username", "left_semi")
             .dropDuplicates(["username", "task_id"]))
    lists = board.groupBy("username").agg(F.sort_array(F.collect_list(item), asc=False).alias("_tasks"))
    counters = (joined.groupBy(F.col("assigned_to").alias("username"))
                .agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(F.col("status") == s).alias(s)
                       for s in ["completed", "in_progress", "pending", "followup_needed"]]))
    empty = F.array().cast("array<struct<task_id:bigint,title:string,status_label:string>>")
    shown = F.transform("_tasks", lambda x: F.struct(
        x["task_id"].alias("task_id"), x["title"].alias("title"), x["status_label"].alias("status_label")))
    return (members.join(lists, "username", "left").join(counters, "username", "left")
            .select("username", X.user_initial("username").alias("initial"),
                    F.coalesce(shown, empty).alias("tasks"),
                    F.coalesce("total", F.lit(0)).alias("total"),
                    "completed", "in_progress", "pending", "followup_needed"))


def unassigned_tasks(t: Tables) -> DataFrame:
    """Tasks with no assignment row naming a (non-null) assignee."""
    assigned = t.task_assignments.where(F.col("assigned_to").isNotNull()).select("task_id")
    return (t.tasks.join(assigned, "task_id", "left_anti")
            .select("task_id", "title", "assigned_by", "status", "created_at"))


def task_participants(t: Tables) -> DataFrame:
    """Per task: creator, assignees and thread writers (not System), sorted."""
    no, yes = F.lit(False), F.lit(True)
    names = (t.tasks.select("task_id", F.col("assigned_by").alias("name"), no.alias("a"), no.alias("w"))
             .unionByName(t.task_assignments.select("task_id", F.col("assigned_to").alias("name"),
                                                    yes.alias("a"), no.alias("w")))
             .unionByName(t.messages.where(F.col("sender") != schemas.SYSTEM_SENDER)
                          .select("task_id", F.col("sender").alias("name"), no.alias("a"), yes.alias("w")))
             .where(F.col("task_id").isNotNull() & F.col("name").isNotNull()))
    per_name = names.groupBy("task_id", "name").agg(F.max("a").alias("a"), F.max("w").alias("w"))
    per_task = per_name.groupBy("task_id").agg(
        F.sort_array(F.collect_list("name")).alias("participants"),
        F.count_if("a").alias("assignees"), F.count_if("w").alias("writers"))
    return (t.tasks.select("task_id").join(per_task, "task_id", "left")
            .select("task_id",
                    F.coalesce("participants", _empty_names()).alias("participants"),
                    F.size(F.coalesce("participants", _empty_names())).cast("bigint").alias("participant_count"),
                    F.coalesce("assignees", F.lit(0)).cast("bigint").alias("assignees"),
                    F.coalesce("writers", F.lit(0)).cast("bigint").alias("writers")))


# Reference SQL (DuckDB) over views named like the stored tables; each states
# the same result as plain joins, without the pre-aggregation used above.
BOSS_TASK_BOARD_SQL = """
SELECT t.task_id, t.title, t.description, t.assigned_by,
       coalesce((SELECT list(DISTINCT a.assigned_to ORDER BY a.assigned_to) FROM task_assignments a
                 WHERE a.task_id = t.task_id AND a.assigned_to IS NOT NULL), []) AS assigned_to,
       t.due_date, t.status, t.created_at,
       CAST((SELECT count(m.message_id) FROM tasks t2
             LEFT JOIN task_assignments a ON a.task_id = t2.task_id
             JOIN messages m ON m.task_id = t2.task_id
             WHERE t2.task_id = t.task_id) AS BIGINT) AS message_count,
       CAST((SELECT count(*) FROM messages m WHERE m.task_id = t.task_id) AS BIGINT) AS thread_length
FROM tasks t
"""

MEMBER_TASK_BOARD_SQL = """
WITH j AS (
  SELECT t.task_id, a.assigned_to, t.assigned_by FROM tasks t JOIN task_assignments a ON a.task_id = t.task_id
), v AS (
  SELECT assigned_to AS viewer, task_id, assigned_to FROM j WHERE assigned_to IS NOT NULL
  UNION ALL
  SELECT assigned_by AS viewer, task_id, assigned_to FROM j
  WHERE assigned_by IS NOT NULL AND assigned_to IS DISTINCT FROM assigned_by
), g AS (
  SELECT viewer, task_id, count(*) AS visible_rows,
         coalesce(list(DISTINCT assigned_to ORDER BY assigned_to) FILTER (WHERE assigned_to IS NOT NULL), [])
           AS assigned_to
  FROM v GROUP BY viewer, task_id
)
SELECT g.viewer, t.task_id, t.title, t.description, t.assigned_by, g.assigned_to, t.due_date, t.status,
       t.created_at,
       CAST(g.visible_rows * (SELECT count(*) FROM messages m WHERE m.task_id = t.task_id) AS BIGINT)
         AS message_count,
       CAST((SELECT count(*) FROM messages m WHERE m.task_id = t.task_id) AS BIGINT) AS thread_length
FROM g JOIN tasks t ON t.task_id = g.task_id
"""

TASK_THREAD_SQL = """
SELECT message_id, task_id, sender, message, timestamp, message_type,
       CAST(row_number() OVER (PARTITION BY task_id ORDER BY timestamp, message_id) AS BIGINT) AS seq
FROM messages WHERE task_id IS NOT NULL
"""

UNASSIGNED_TASKS_SQL = """
SELECT task_id, title, assigned_by, status, created_at FROM tasks t
WHERE NOT EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = t.task_id AND a.assigned_to IS NOT NULL)
"""

TASK_PARTICIPANTS_SQL = """
WITH names AS (
  SELECT task_id, assigned_by AS name FROM tasks
  UNION SELECT task_id, assigned_to FROM task_assignments
  UNION SELECT task_id, sender FROM messages WHERE sender <> 'System'
)
SELECT t.task_id,
       coalesce((SELECT list(n.name ORDER BY n.name) FROM names n
                 WHERE n.task_id = t.task_id AND n.name IS NOT NULL), []) AS participants,
       CAST((SELECT count(*) FROM names n WHERE n.task_id = t.task_id AND n.name IS NOT NULL) AS BIGINT)
         AS participant_count,
       CAST((SELECT count(DISTINCT a.assigned_to) FROM task_assignments a WHERE a.task_id = t.task_id) AS BIGINT)
         AS assignees,
       CAST((SELECT count(DISTINCT m.sender) FROM messages m
             WHERE m.task_id = t.task_id AND m.sender <> 'System') AS BIGINT) AS writers
FROM tasks t
"""

THREAD_PAGES_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY timestamp, message_id) AS seq
  FROM messages WHERE task_id IS NOT NULL
)
SELECT task_id, CAST((seq - 1) // 50 + 1 AS BIGINT) AS page, CAST(min(seq) AS BIGINT) AS first_seq,
       list({'message_id': message_id, 'sender': sender, 'message': message, 'timestamp': timestamp,
             'message_type': message_type} ORDER BY seq) AS messages
FROM s GROUP BY task_id, (seq - 1) // 50 + 1
"""

_VIEWERS_CTE = """
WITH j AS (
  SELECT t.task_id, a.assigned_to, t.assigned_by FROM tasks t JOIN task_assignments a ON a.task_id = t.task_id
), v AS (
  SELECT DISTINCT viewer, task_id FROM (
    SELECT assigned_to AS viewer, task_id FROM j WHERE assigned_to IS NOT NULL
    UNION ALL SELECT assigned_by, task_id FROM j WHERE assigned_by IS NOT NULL)
)
"""

_STATUS_LABEL_SQL = ("list_aggregate(list_transform(string_split(replace(t.status, '_', ' '), ' '), "
                     "lambda w: upper(w[1:1]) || lower(w[2:])), 'string_agg', ' ')")

TASK_CARDS_SQL = _VIEWERS_CTE + f"""
SELECT v.viewer, t.task_id, t.title, {_STATUS_LABEL_SQL} AS status_label,
       CASE WHEN t.status IN ('pending', 'in_progress', 'completed', 'followup_needed') THEN t.status
            ELSE 'pending' END AS status_category,
       coalesce((SELECT list({{'message_id': m.message_id,
                               'shown_sender': CASE WHEN m.sender = 'System' THEN NULL ELSE m.sender END,
                               'body': m.message,
                               'kind': CASE WHEN m.sender = 'System' THEN 'system'
                                            WHEN m.sender = v.viewer THEN 'sender' ELSE 'receiver' END,
                               'shown_at': strftime(m.timestamp, '%b %d at %I:%M %p')}}
                              ORDER BY m.timestamp, m.message_id)
                 FROM messages m WHERE m.task_id = t.task_id), []) AS thread
FROM v JOIN tasks t ON t.task_id = v.task_id
"""

MEMBER_PROFILE_SQL = _VIEWERS_CTE + f"""
, c AS (
  SELECT a.assigned_to AS username, count(*) AS total,
         sum(CASE WHEN t.status = 'completed' THEN 1 ELSE 0 END) AS completed,
         sum(CASE WHEN t.status = 'in_progress' THEN 1 ELSE 0 END) AS in_progress,
         sum(CASE WHEN t.status = 'pending' THEN 1 ELSE 0 END) AS pending,
         sum(CASE WHEN t.status = 'followup_needed' THEN 1 ELSE 0 END) AS followup_needed
  FROM task_assignments a JOIN tasks t ON t.task_id = a.task_id GROUP BY a.assigned_to
)
SELECT u.username, replace(upper(substr(u.username, 1, 1)), 'ẞ', 'SS') AS initial,
       coalesce((SELECT list({{'task_id': t.task_id, 'title': t.title, 'status_label': {_STATUS_LABEL_SQL}}}
                              ORDER BY t.created_at DESC, t.task_id DESC)
                 FROM v JOIN tasks t ON t.task_id = v.task_id WHERE v.viewer = u.username), []) AS tasks,
       CAST(coalesce(c.total, 0) AS BIGINT) AS total, CAST(c.completed AS BIGINT) AS completed,
       CAST(c.in_progress AS BIGINT) AS in_progress, CAST(c.pending AS BIGINT) AS pending,
       CAST(c.followup_needed AS BIGINT) AS followup_needed
FROM users u LEFT JOIN c ON c.username = u.username
WHERE u.role = 'member'
"""


def overdue_tasks(t: Tables, as_of) -> DataFrame:
    """Tasks due before ``as_of`` (a date) whose status is not exactly ``completed``.

    Each row carries the sorted assignees and how many days it is overdue, so a
    boss can chase the oldest first.
    """
    day = F.lit(as_of).cast("date")
    late = t.tasks.where((F.col("due_date") < day) & ~F.coalesce(F.col("status") == "completed", F.lit(False)))
    names = (t.task_assignments.where(F.col("assigned_to").isNotNull()).groupBy("task_id")
             .agg(F.sort_array(F.collect_set("assigned_to")).alias("assigned_to")))
    return (late.join(names, "task_id", "left")
            .select("task_id", "title", "assigned_by", F.coalesce("assigned_to", _empty_names()).alias("assigned_to"),
                    "due_date", "status", F.datediff(day, F.col("due_date")).cast("bigint").alias("days_overdue")))


# The date the registered overdue report is taken on; both sides use it.
OVERDUE_AS_OF = "2026-12-31"

OVERDUE_TASKS_SQL = """
SELECT t.task_id, t.title, t.assigned_by,
       coalesce((SELECT list(DISTINCT a.assigned_to ORDER BY a.assigned_to) FROM task_assignments a
                 WHERE a.task_id = t.task_id AND a.assigned_to IS NOT NULL), []) AS assigned_to,
       t.due_date, t.status, CAST(DATE '2026-12-31' - t.due_date AS BIGINT) AS days_overdue
FROM tasks t
WHERE t.due_date < DATE '2026-12-31' AND NOT coalesce(t.status = 'completed', false)
"""
