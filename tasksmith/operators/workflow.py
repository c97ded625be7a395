"""Validated batch writes: new tasks, self-assignments, status changes and posts.

Each job takes a table of requests (one row per distinct ``request_id``),
judges every request against the tables as stored before the batch, and
returns the accepted rows, the new tables and the refused requests with a
reason. New ids follow request order without gaps (see
:func:`tasksmith.operators.ranking.number_rows`). Status changes to one task
chain in request order; the chain is computed with a skew-safe numbering
and a self-join on (task, position) instead of a window over the task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.functions import columns as X
from tasksmith.operators.access import may_change_status, may_view, with_task_facts
from tasksmith.operators.ranking import max_value, number_rows, sequence_within
from tasksmith.session import checkpoint_dir
from tasksmith.sources.tables import Tables


@dataclass
class WriteResult:
    """Outcome of a batch write: accepted rows, new tables, refusals.

    ``prior_task_id`` / ``prior_message_id`` are the last ids issued before
    the batch; new ids continue from them.
    """

    accepted: DataFrame
    tables: Tables
    refused: DataFrame
    prior_task_id: int | None = None
    prior_message_id: int | None = None


def _role_of(t: Tables, requests: DataFrame, actor: str) -> DataFrame:
    roles = t.users.select(F.col("username").alias(actor), F.col("role").alias("_role"))
    return requests.join(roles, actor, "left")


def _not_allowed() -> F.Column:
    return F.col("_role").isNull() | (F.col("_role") == "database")


def _due_invalid() -> F.Column:
    return F.col("due_date").isNull() | (F.col("due_date") < F.to_date("requested_at"))


def validate_task_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """First refusal reason per new-task request, or null.

    Order: ``not_allowed``, ``missing_field``, ``assignee_not_member``,
    ``due_date_invalid``. Assignees are checked by exploding the lists and
    joining to the member names, then folding back per request.
    """
    members = (t.users.where(F.col("role") == "member").select(F.col("username").alias("_name"))
               .distinct().withColumn("_member", F.lit(True)))
    elements = (requests.select("request_id", F.explode("assigned_to").alias("_name"))
                .join(members, "_name", "left")
                .groupBy("request_id")
                .agg(F.max(F.col("_member").isNull()).alias("_bad_assignee")))
    judged = _role_of(t, requests, "actor").join(elements, "request_id", "left")
    missing = (X.is_empty("title") | X.is_empty("description") | F.col("assigned_to").isNull()
               | (F.size("assigned_to") == 0))
    reason = (F.when(_not_allowed(), F.lit("not_allowed"))
              .when(missing, F.lit("missing_field"))
              .when(F.coalesce("_bad_assignee", F.lit(False)), F.lit("assignee_not_member"))
              .when(_due_invalid(), F.lit("due_date_invalid")))
    return judged.withColumn("reject_reason", reason).drop("_role", "_bad_assignee")


def _last(df: DataFrame, col: str, given: int | None) -> int:
    return given if given is not None else max_value(df, col)


def create_tasks(t: Tables, requests: DataFrame, last_task_id: int | None = None) -> WriteResult:
    judged = validate_task_requests(t, requests)
    last = _last(t.tasks, "task_id", last_task_id)
    ok = judged.where(F.col("reject_reason").isNull())
    numbered = number_rows(ok, ["request_id"], last + 1, "task_id")
    accepted = numbered.select(
        "request_id", "task_id", "title", "description", F.col("actor").alias("assigned_by"),
        X.dedupe_keep_order("assigned_to").alias("assigned_to"), "due_date",
        F.lit("pending").alias("status"), F.col("requested_at").alias("created_at"))
    new_tasks = t.tasks.unionByName(accepted.select(*schemas.TASKS.fieldNames()))
    new_pairs = accepted.select("task_id", F.explode("assigned_to").alias("assigned_to"))
    tables = t.with_table("tasks", new_tasks).with_table(
        "task_assignments", t.task_assignments.unionByName(new_pairs))
    refused = judged.where(F.col("reject_reason").isNotNull()).select("request_id", "actor", "reject_reason")
    return WriteResult(accepted, tables, refused, prior_task_id=last)


def _validate_self_assign(t: Tables, requests: DataFrame) -> DataFrame:
    reason = (F.when(_not_allowed(), F.lit("not_allowed"))
              .when(X.is_empty("title") | X.is_empty("description"), F.lit("missing_field"))
              .when(_due_invalid(), F.lit("due_date_invalid")))
    return _role_of(t, requests, "actor").withColumn("reject_reason", reason).drop("_role")


def self_assign_tasks(t: Tables, requests: DataFrame, last_task_id: int | None = None,
                      last_message_id: int | None = None) -> WriteResult:
    """Create each accepted task assigned to its actor, with a System note."""
    judged = _validate_self_assign(t, requests)
    last_task = _last(t.tasks, "task_id", last_task_id)
    last_msg = _last(t.messages, "message_id", last_message_id)
    ranked = number_rows(judged.where(F.col("reject_reason").isNull()), ["request_id"], 1, "_rank")
    accepted = ranked.select(
        "request_id", (F.col("_rank") + last_task).alias("task_id"),
        (F.col("_rank") + last_msg).alias("message_id"), F.col("actor").alias("assigned_by"),
        "title", "description", "due_date", F.lit("pending").alias("status"),
        F.col("requested_at").alias("created_at"), X.self_assign_text("actor").alias("message"))
    new_tasks = t.tasks.unionByName(accepted.select(*schemas.TASKS.fieldNames()))
    pairs = accepted.select("task_id", F.col("assigned_by").alias("assigned_to"))
    notes = accepted.select("message_id", "task_id", F.lit(schemas.SYSTEM_SENDER).alias("sender"), "message",
                            F.col("created_at").alias("timestamp"), F.lit("system").alias("message_type"))
    tables = (t.with_table("tasks", new_tasks)
              .with_table("task_assignments", t.task_assignments.unionByName(pairs))
              .with_table("messages", t.messages.unionByName(notes)))
    refused = judged.where(F.col("reject_reason").isNotNull()).select("request_id", "actor", "reject_reason")
    return WriteResult(accepted, tables, refused, prior_task_id=last_task, prior_message_id=last_msg)


def set_task_status(tasks: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw status updates: per task the highest request id with a status wins."""
    winners = (changes.where(F.col("new_status").isNotNull()).groupBy("task_id")
               .agg(F.max_by("new_status", "request_id").alias("_new")))
    return (tasks.join(winners, "task_id", "left")
            .withColumn("status", F.coalesce("_new", "status"))
            .select(*schemas.TASKS.fieldNames()))


def _status_refusal() -> F.Column:
    return (F.when(~F.col("_exists"), F.lit("task_not_found"))
            .when(F.col("_role").isNull(), F.lit("unknown_actor"))
            .when(F.col("_role") == "database", F.lit("not_allowed"))
            .when(~may_change_status(), F.lit("not_assignee"))
            .when(F.col("new_status").isNull() | ~F.col("new_status").isin(*schemas.STATUSES),
                  F.lit("invalid_status")))


def status_chain(allowed: DataFrame, stored: DataFrame) -> DataFrame:
    """Old status for each allowed change, chaining per task in request order.

    After any allowed change the task's status equals its new status (a
    no-op leaves it there already), so a change's old status is the new
    status of the previous allowed change to the task, or the stored one.
    ``allowed`` has task_id, request_id, new_status; ``stored`` has task_id
    and status.
    """
    seq = sequence_within(allowed, ["task_id"], ["request_id"], out="_seq")
    prev = seq.select("task_id", (F.col("_seq") + 1).alias("_seq"), F.col("new_status").alias("_prev"))
    return (seq.join(prev, ["task_id", "_seq"], "left")
            .join(stored.select("task_id", F.col("status").alias("_stored")), "task_id", "left")
            .withColumn("old_status", F.coalesce("_prev", "_stored"))
            .drop("_seq", "_prev", "_stored"))


def judge_status_changes(t: Tables, changes: DataFrame) -> DataFrame:
    """Status-change requests with ``reject_reason`` (null when allowed).

    Permission, existence and domain depend only on the stored tables, so
    every request is judged on its own.
    """
    return with_task_facts(changes, t, "actor").withColumn("reject_reason", _status_refusal())


def audited_changes(allowed: DataFrame, stored: DataFrame, last_message_id: int) -> DataFrame:
    """Applied changes with old and new status and numbered audit messages.

    ``allowed`` holds request_id, requested_at, task_id, new_status of the
    permitted, valid requests; a change equal to the current status is a
    no-op and gets no message.
    """
    applied = status_chain(allowed, stored).where(F.col("new_status") != F.col("old_status"))
    numbered = number_rows(applied, ["request_id"], last_message_id + 1, "message_id")
    return numbered.select(
        "request_id", "message_id", "task_id", "old_status", "new_status",
        X.status_change_text("old_status", "new_status").alias("message"),
        F.col("requested_at").alias("timestamp"))


def change_status_audited(t: Tables, changes: DataFrame, last_message_id: int | None = None) -> WriteResult:
    """Permitted, valid, real status changes, each logged as a System message.

    The judged requests are written once. Judging refers to ``tasks`` several
    times, and so would each use of its outcome; batches that build on one
    another would then multiply their plans.
    """
    checkpoint_dir(changes.sparkSession)
    judged = judge_status_changes(t, changes).checkpoint()
    allowed = judged.where(F.col("reject_reason").isNull()).select(
        "request_id", "requested_at", "task_id", "new_status")
    last_msg = _last(t.messages, "message_id", last_message_id)
    accepted = audited_changes(allowed, t.tasks, last_msg).checkpoint()
    final = (allowed.groupBy("task_id").agg(F.max_by("new_status", "request_id").alias("_final")))
    new_tasks = (t.tasks.join(final, "task_id", "left")
                 .withColumn("status", F.coalesce("_final", "status")).select(*schemas.TASKS.fieldNames()))
    notes = accepted.select("message_id", "task_id", F.lit(schemas.SYSTEM_SENDER).alias("sender"), "message",
                            "timestamp", F.lit("system").alias("message_type"))
    tables = t.with_table("tasks", new_tasks).with_table("messages", t.messages.unionByName(notes))
    refused = judged.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "actor", "task_id", "reject_reason")
    return WriteResult(accepted, tables, refused, prior_message_id=last_msg)


def _post_refusal() -> F.Column:
    kind = F.col("_type")
    return (F.when(~kind.isin(*schemas.MESSAGE_TYPES), F.lit("invalid_type"))
            .when((kind == "user") & X.is_empty("message"), F.lit("empty_message"))
            .when((kind == "user") & ~may_view("sender"), F.lit("not_allowed")))


def post_messages(t: Tables, posts: DataFrame, last_message_id: int | None = None) -> WriteResult:
    """Append accepted posts; System-type text is prefixed with its sender."""
    typed = posts.withColumn("_type", F.coalesce(F.col("message_type"), F.lit("user")))
    judged = with_task_facts(typed, t, "sender").withColumn("reject_reason", _post_refusal())
    last_msg = _last(t.messages, "message_id", last_message_id)
    numbered = number_rows(judged.where(F.col("reject_reason").isNull()), ["request_id"], last_msg + 1,
                           "message_id")
    text = F.when(F.col("_type") == "system", X.system_post_text("sender", "message")).otherwise(F.col("message"))
    accepted = numbered.select("request_id", "message_id", "task_id", "sender", text.alias("message"),
                               F.col("requested_at").alias("timestamp"), F.col("_type").alias("message_type"))
    tables = t.with_table("messages", t.messages.unionByName(accepted.drop("request_id")))
    refused = judged.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "sender", "task_id", "reject_reason")
    return WriteResult(accepted, tables, refused, prior_message_id=last_msg)


def rejection_summary(t: Tables, feeds: dict[str, DataFrame]) -> DataFrame:
    """Refused requests per feed and reason across the write jobs."""
    from tasksmith.operators.accounts import validate_signups

    parts = [
        validate_signups(t.users, feeds["signup_requests"]).select(
            F.lit("signup_requests").alias("feed"), "reject_reason"),
        validate_task_requests(t, feeds["task_requests"]).select(
            F.lit("task_requests").alias("feed"), "reject_reason"),
        _validate_self_assign(t, feeds["self_assign_requests"]).select(
            F.lit("self_assign_requests").alias("feed"), "reject_reason"),
        with_task_facts(feeds["status_changes"], t, "actor").select(
            F.lit("status_changes").alias("feed"), _status_refusal().alias("reject_reason")),
        with_task_facts(feeds["message_posts"].withColumn(
            "_type", F.coalesce(F.col("message_type"), F.lit("user"))), t, "sender").select(
            F.lit("message_posts").alias("feed"), _post_refusal().alias("reject_reason")),
    ]
    refused = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("reject_reason").isNotNull())
    return (refused.groupBy("feed", F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("requests")))


VALIDATE_TASK_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM task_requests),
bad AS (
  SELECT request_id, bool_or(m.username IS NULL) AS bad
  FROM (SELECT request_id, unnest(assigned_to) AS name FROM r) e
  LEFT JOIN (SELECT DISTINCT username FROM users WHERE role = 'member') m ON m.username = e.name
  GROUP BY request_id
)
SELECT r.request_id, r.actor,
  CASE WHEN u.role IS NULL OR u.role = 'database' THEN 'not_allowed'
       WHEN coalesce(length(r.title), 0) = 0 OR coalesce(length(r.description), 0) = 0
            OR r.assigned_to IS NULL OR len(r.assigned_to) = 0 THEN 'missing_field'
       WHEN coalesce(bad.bad, false) THEN 'assignee_not_member'
       WHEN r.due_date IS NULL OR r.due_date < CAST(r.requested_at AS DATE) THEN 'due_date_invalid'
  END AS reject_reason
FROM r LEFT JOIN users u ON u.username = r.actor LEFT JOIN bad ON bad.request_id = r.request_id
"""

SET_TASK_STATUS_SQL = """
WITH w AS (SELECT task_id, arg_max(new_status, request_id) AS s FROM status_changes
           WHERE new_status IS NOT NULL GROUP BY task_id)
SELECT t.task_id, t.title, t.description, t.assigned_by, t.due_date, coalesce(w.s, t.status) AS status, t.created_at
FROM tasks t LEFT JOIN w ON w.task_id = t.task_id
"""

_CHAINED_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, actor, task_id, new_status FROM status_changes),
f AS (
  SELECT r.*, u.role, t.status AS stored, t.task_id IS NOT NULL AS ex,
         EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = r.task_id AND a.assigned_to = r.actor) AS asg
  FROM r LEFT JOIN users u ON u.username = r.actor LEFT JOIN tasks t ON t.task_id = r.task_id
), ok AS (
  SELECT * FROM f WHERE ex AND role IS NOT NULL AND role <> 'database' AND (role = 'boss' OR asg)
    AND new_status IN ('pending', 'in_progress', 'completed', 'followup_needed')
), ch AS (
  SELECT *, coalesce(lag(new_status) OVER (PARTITION BY task_id ORDER BY request_id), stored) AS old_status
  FROM ok
)
"""

CHANGE_STATUS_AUDITED_SQL = _CHAINED_CHANGES_SQL + """
, ap AS (SELECT * FROM ch WHERE new_status <> old_status)
SELECT request_id,
       CAST((SELECT max(message_id) FROM messages) + row_number() OVER (ORDER BY request_id) AS BIGINT) AS message_id,
       task_id, old_status, new_status,
       'System updated: Task status changed from ' || old_status || ' to ' || new_status AS message,
       requested_at AS timestamp
FROM ap
"""

# The stream numbers every allowed request as it arrives, so those without effect leave gaps.
STREAM_STATUS_CHANGES_SQL = _CHAINED_CHANGES_SQL + """
, numbered AS (
  SELECT *, CAST((SELECT max(message_id) FROM messages) + row_number() OVER (ORDER BY request_id) AS BIGINT) AS message_id FROM ch
)
SELECT request_id, message_id, task_id, old_status, new_status,
       'System updated: Task status changed from ' || old_status || ' to ' || new_status AS message,
       requested_at AS timestamp
FROM numbered WHERE new_status <> old_status
"""

POST_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, task_id, sender, message, message_type FROM message_posts),
f AS (
  SELECT r.*, coalesce(r.message_type, 'user') AS typ, u.role, t.task_id IS NOT NULL AS ex, t.assigned_by AS creator,
         EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = r.task_id) AS has_rows,
         EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = r.task_id AND a.assigned_to = r.sender) AS asg
  FROM r LEFT JOIN users u ON u.username = r.sender LEFT JOIN tasks t ON t.task_id = r.task_id
), ok AS (
  SELECT * FROM f WHERE typ = 'system' OR (typ = 'user' AND coalesce(length(message), 0) > 0 AND ex AND (
    role = 'boss' OR (role IS NOT NULL AND role NOT IN ('boss', 'database') AND (asg OR (creator = sender AND has_rows)))))
)
SELECT request_id,
       CAST((SELECT max(message_id) FROM messages) + row_number() OVER (ORDER BY request_id) AS BIGINT) AS message_id,
       task_id, sender,
       CASE WHEN typ = 'system' THEN sender || ' updated: ' || message ELSE message END AS message,
       requested_at AS timestamp, typ AS message_type
FROM ok
"""

CREATE_TASKS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM task_requests),
bad AS (
  SELECT request_id, bool_or(m.username IS NULL) AS bad
  FROM (SELECT request_id, unnest(assigned_to) AS name FROM r) e
  LEFT JOIN (SELECT DISTINCT username FROM users WHERE role = 'member') m ON m.username = e.name
  GROUP BY request_id
), ok AS (
  SELECT r.* FROM r LEFT JOIN users u ON u.username = r.actor LEFT JOIN bad ON bad.request_id = r.request_id
  WHERE u.role IS NOT NULL AND u.role <> 'database'
    AND coalesce(length(r.title), 0) > 0 AND coalesce(length(r.description), 0) > 0
    AND r.assigned_to IS NOT NULL AND len(r.assigned_to) > 0 AND NOT coalesce(bad.bad, false)
    AND r.due_date IS NOT NULL AND r.due_date >= CAST(r.requested_at AS DATE)
)
SELECT request_id,
       CAST((SELECT max(task_id) FROM tasks) + row_number() OVER (ORDER BY request_id) AS BIGINT) AS task_id,
       title, description, actor AS assigned_by,
       list_filter(assigned_to, lambda x, i: list_position(assigned_to, x) = i) AS assigned_to, due_date,
       'pending' AS status, requested_at AS created_at
FROM ok
"""

SELF_ASSIGN_TASKS_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, actor, title, description, due_date FROM self_assign_requests),
ok AS (
  SELECT r.* FROM r LEFT JOIN users u ON u.username = r.actor
  WHERE u.role IS NOT NULL AND u.role <> 'database'
    AND coalesce(length(r.title), 0) > 0 AND coalesce(length(r.description), 0) > 0
    AND r.due_date IS NOT NULL AND r.due_date >= CAST(r.requested_at AS DATE)
), n AS (SELECT *, row_number() OVER (ORDER BY request_id) AS k FROM ok)
SELECT request_id, CAST((SELECT max(task_id) FROM tasks) + k AS BIGINT) AS task_id,
       CAST((SELECT max(message_id) FROM messages) + k AS BIGINT) AS message_id,
       actor AS assigned_by, title, description, due_date, 'pending' AS status, requested_at AS created_at,
       'System updated: Task self-assigned by ' || actor AS message
FROM n
"""

REJECTION_SUMMARY_SQL = """
WITH su AS (SELECT DISTINCT request_id, username, password, confirm_password FROM signup_requests),
su_e AS (
  SELECT *, CASE WHEN coalesce(password, '') <> coalesce(confirm_password, '') THEN 'password_mismatch'
                 WHEN coalesce(username, '') = '' OR coalesce(password, '') = '' THEN 'empty_field' END AS early,
         username IN (SELECT username FROM users) AS stored
  FROM su
), su_w AS (SELECT username, min(request_id) AS winner FROM su_e WHERE early IS NULL AND NOT stored GROUP BY username),
su_r AS (
  SELECT 'signup_requests' AS feed,
         coalesce(e.early, CASE WHEN e.stored OR e.request_id <> w.winner THEN 'name_taken' END) AS reason
  FROM su_e e LEFT JOIN su_w w ON w.username = e.username
),
tr AS (SELECT DISTINCT ON (request_id) * FROM task_requests),
tr_bad AS (
  SELECT request_id, bool_or(m.username IS NULL) AS bad
  FROM (SELECT request_id, unnest(assigned_to) AS name FROM tr) e
  LEFT JOIN (SELECT DISTINCT username FROM users WHERE role = 'member') m ON m.username = e.name
  GROUP BY request_id
),
tr_r AS (
  SELECT 'task_requests' AS feed,
    CASE WHEN u.role IS NULL OR u.role = 'database' THEN 'not_allowed'
         WHEN coalesce(length(r.title), 0) = 0 OR coalesce(length(r.description), 0) = 0
              OR r.assigned_to IS NULL OR len(r.assigned_to) = 0 THEN 'missing_field'
         WHEN coalesce(b.bad, false) THEN 'assignee_not_member'
         WHEN r.due_date IS NULL OR r.due_date < CAST(r.requested_at AS DATE) THEN 'due_date_invalid' END AS reason
  FROM tr r LEFT JOIN users u ON u.username = r.actor LEFT JOIN tr_bad b ON b.request_id = r.request_id
),
sa AS (SELECT DISTINCT request_id, requested_at, actor, title, description, due_date FROM self_assign_requests),
sa_r AS (
  SELECT 'self_assign_requests' AS feed,
    CASE WHEN u.role IS NULL OR u.role = 'database' THEN 'not_allowed'
         WHEN coalesce(length(r.title), 0) = 0 OR coalesce(length(r.description), 0) = 0 THEN 'missing_field'
         WHEN r.due_date IS NULL OR r.due_date < CAST(r.requested_at AS DATE) THEN 'due_date_invalid' END AS reason
  FROM sa r LEFT JOIN users u ON u.username = r.actor
),
sc AS (SELECT DISTINCT request_id, actor, task_id, new_status FROM status_changes),
sc_r AS (
  SELECT 'status_changes' AS feed,
    CASE WHEN t.task_id IS NULL THEN 'task_not_found'
         WHEN u.role IS NULL THEN 'unknown_actor'
         WHEN u.role = 'database' THEN 'not_allowed'
         WHEN u.role <> 'boss' AND NOT EXISTS (SELECT 1 FROM task_assignments a
              WHERE a.task_id = r.task_id AND a.assigned_to = r.actor) THEN 'not_assignee'
         WHEN r.new_status IS NULL OR r.new_status NOT IN ('pending', 'in_progress', 'completed', 'followup_needed')
              THEN 'invalid_status' END AS reason
  FROM sc r LEFT JOIN users u ON u.username = r.actor LEFT JOIN tasks t ON t.task_id = r.task_id
),
mp AS (SELECT DISTINCT request_id, task_id, sender, message, message_type FROM message_posts),
mp_f AS (
  SELECT r.*, coalesce(r.message_type, 'user') AS typ, u.role, t.task_id IS NOT NULL AS ex, t.assigned_by AS creator,
         EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = r.task_id) AS has_rows,
         EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = r.task_id AND a.assigned_to = r.sender) AS asg
  FROM mp r LEFT JOIN users u ON u.username = r.sender LEFT JOIN tasks t ON t.task_id = r.task_id
),
mp_r AS (
  SELECT 'message_posts' AS feed,
    CASE WHEN typ NOT IN ('user', 'system') THEN 'invalid_type'
         WHEN typ = 'user' AND coalesce(length(message), 0) = 0 THEN 'empty_message'
         WHEN typ = 'user' AND NOT coalesce(ex AND (role = 'boss' OR (role IS NOT NULL AND role NOT IN ('boss', 'database')
              AND (asg OR (creator = sender AND has_rows)))), false) THEN 'not_allowed' END AS reason
  FROM mp_f
)
SELECT feed, reason, CAST(count(*) AS BIGINT) AS requests
FROM (SELECT * FROM su_r UNION ALL SELECT * FROM tr_r UNION ALL SELECT * FROM sa_r
      UNION ALL SELECT * FROM sc_r UNION ALL SELECT * FROM mp_r)
WHERE reason IS NOT NULL
GROUP BY feed, reason
"""
