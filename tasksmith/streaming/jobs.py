"""Restartable Structured Streaming versions of the write and statistics jobs.

Every job reads its feed with the file stream source and writes through
``foreachBatch``. Each attempt at micro-batch N writes new folders
(``{out}/{table}/epoch=N/attempt=A``) and then a commit marker
``{out}/_commits/N.json`` naming the attempt; nothing is overwritten. Readers
take only committed attempts, and a micro-batch replayed after its commit is
skipped, so output is exactly-once. The checkpoint under
``{out}/_checkpoint`` keeps source progress and operator state across
restarts. Ids issued in epoch N continue from those recorded in the commit
of the last earlier epoch, so a replayed epoch issues the same ids.

Each job has a ``*_view`` function resolving the epoch folders into the
current result. Acceptance rules are those of the batch jobs in
:mod:`tasksmith.operators.workflow` and :mod:`tasksmith.operators.accounts`,
judged against the stored tables as they were when the stream started.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.functions import columns as X
from tasksmith.operators import accounts, stats, workflow
from tasksmith.operators.ranking import max_value, number_rows
from tasksmith.session import fresh_root
from tasksmith.sources import store
from tasksmith.sources.tables import read_tables, stored_paths

_EPOCH = "epoch"
_COMMITS = "_commits"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a stored table or feed, a folder of files or a single file."""
    return reduce(DataFrame.unionByName, [_stream_path(spark, path, name, max_files) for path in stored_paths(spark, root, name)])


def _stream_path(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ALL_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    p, fs = store.file_system(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)


def _epoch_path(out: str, table: str, epoch: int, attempt: str) -> str:
    return f"{out}/{table}/{_EPOCH}={epoch:012d}/attempt={attempt}"


def _new_attempt() -> str:
    # A letter first, so partition discovery reads the folder name as text.
    return "a" + uuid.uuid4().hex[:12]


def write_epoch(df: DataFrame, out: str, table: str, epoch: int, attempt: str) -> DataFrame:
    """Write one table of one attempt at a micro-batch and read it back."""
    path = _epoch_path(out, table, epoch, attempt)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _commit_path(out: str, epoch: int) -> str:
    return f"{out}/{_COMMITS}/{epoch:012d}.json"


def _is_committed(spark: SparkSession, out: str, epoch: int) -> bool:
    return store.has_text(spark, _commit_path(out, epoch))


def _commit_epoch(spark: SparkSession, out: str, epoch: int, attempt: str, ids: dict | None = None) -> None:
    store.write_text(spark, _commit_path(out, epoch),
                     json.dumps({"epoch": epoch, "attempt": attempt, "ids": ids or {}}))


def read_epochs(spark: SparkSession, out: str, table: str, schema: str) -> DataFrame:
    """Committed rows of one output table, with an ``epoch`` column."""
    path = f"{out}/{table}"
    commits = f"{out}/{_COMMITS}"
    if not (store.exists(spark, path) and store.exists(spark, commits)):
        return spark.createDataFrame([], f"{schema}, {_EPOCH} bigint")
    done = spark.read.schema("epoch bigint, attempt string").json(commits)
    rows = spark.read.parquet(path).withColumn(_EPOCH, F.col(_EPOCH).cast("bigint"))
    return rows.join(done, [_EPOCH, "attempt"]).drop("attempt")


def _ledger_before(spark: SparkSession, out: str, epoch: int, start: dict) -> dict:
    """Ids recorded by the latest committed epoch before ``epoch``."""
    path = f"{out}/{_COMMITS}"
    if epoch > 0 and store.has_text(spark, _commit_path(out, epoch - 1)):
        # Every epoch commits, so the previous one is nearly always there.
        return json.loads(store.read_text(spark, _commit_path(out, epoch - 1)))["ids"] or dict(start)
    if not store.exists(spark, path):
        return dict(start)
    p, fs = store.file_system(spark, path)
    epochs = sorted(int(st.getPath().getName().split(".")[0]) for st in fs.listStatus(p)
                    if st.getPath().getName().endswith(".json"))
    earlier = [e for e in epochs if e < epoch]
    if not earlier:
        return dict(start)
    return json.loads(store.read_text(spark, _commit_path(out, earlier[-1])))["ids"] or dict(start)


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key's latest epoch (an aggregate, then an equi-join)."""
    latest = df.groupBy(*keys).agg(F.max(_EPOCH).alias(_EPOCH))
    return df.join(latest, [*keys, _EPOCH])


def _requests(stream: DataFrame) -> DataFrame:
    """Requests with id and time, each request_id once across all micro-batches."""
    return (stream.where(F.col("request_id").isNotNull() & F.col("requested_at").isNotNull())
            .dropDuplicates(["request_id"]))


def _run(stream: DataFrame, out: str, handler, mode: str = "append", reused: bool = True) -> None:
    """Run ``handler`` once for every micro-batch that is not committed yet.

    A micro-batch that was committed before the query stopped comes again after
    a restart. It is read through without effect, because the query fails if
    the state of its operators is not brought up to date. ``reused`` says that
    the handler reads a micro-batch more than once.
    """

    def once(batch: DataFrame, epoch: int) -> None:
        if _is_committed(batch.sparkSession, out, epoch):
            batch.write.format("noop").mode("overwrite").save()
            return
        if reused:
            batch.persist()
        try:
            handler(batch, epoch)
        finally:
            batch.unpersist()

    query = (stream.writeStream.outputMode(mode).foreachBatch(once)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- message posts -----------------------------------------------------------------------------

_POST_COLUMNS = ("request_id bigint, message_id bigint, task_id bigint, sender string, message string, "
                 "timestamp timestamp_ntz, message_type string")


def stream_message_posts(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> None:
    t = read_tables(spark, root)
    start = {"message_id": max_value(t.messages, "message_id")}

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = _new_attempt()
        ids = _ledger_before(spark, out, epoch, start)
        result = workflow.post_messages(t, batch, last_message_id=ids["message_id"])
        written = write_epoch(result.accepted, out, "accepted", epoch, attempt)
        write_epoch(result.refused, out, "refused", epoch, attempt)
        _commit_epoch(spark, out, epoch, attempt,
                      {"message_id": max_value(written, "message_id", ids["message_id"])})

    _run(_requests(stream_table(spark, root, "message_posts", max_files)), out, handle)


def message_posts_view(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, out, "accepted", _POST_COLUMNS).drop(_EPOCH)


# --- task requests -----------------------------------------------------------------------------

_TASK_COLUMNS = ("request_id bigint, task_id bigint, title string, description string, assigned_by string, "
                 "assigned_to array<string>, due_date date, status string, created_at timestamp_ntz")


def stream_task_requests(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> None:
    t = read_tables(spark, root)
    start = {"task_id": max_value(t.tasks, "task_id")}

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = _new_attempt()
        ids = _ledger_before(spark, out, epoch, start)
        result = workflow.create_tasks(t, batch, last_task_id=ids["task_id"])
        written = write_epoch(result.accepted, out, "accepted", epoch, attempt)
        # A task and its assignments become visible together, with the epoch's commit.
        write_epoch(written.select(*schemas.TASKS.fieldNames()), out, "tasks_added", epoch, attempt)
        write_epoch(written.select("task_id", F.explode("assigned_to").alias("assigned_to")),
                    out, "task_assignments_added", epoch, attempt)
        write_epoch(result.refused, out, "refused", epoch, attempt)
        _commit_epoch(spark, out, epoch, attempt, {"task_id": max_value(written, "task_id", ids["task_id"])})

    _run(_requests(stream_table(spark, root, "task_requests", max_files)), out, handle)


def task_requests_view(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, out, "accepted", _TASK_COLUMNS).drop(_EPOCH)


# --- sign-ups ----------------------------------------------------------------------------------

_CANDIDATE_COLUMNS = "request_id bigint, username string, password string, role string"


def stream_signups(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> None:
    """Register accounts; the lowest request id wins a name across all batches.

    Refusals that do not depend on other requests (mismatch, empty field, a
    stored name) are final at once. The rest are candidates; the view gives
    each name to its lowest candidate request, so a lower id arriving in a
    later batch still wins.
    """
    users = read_tables(spark, root).users

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = _new_attempt()
        judged = accounts.prejudge_signups(users, batch)
        final = F.coalesce(F.col("_early"), F.when(F.col("_stored"), F.lit("name_taken")))
        write_epoch(judged.where(final.isNull()).select(
            "request_id", "username", X.password_digest("password").alias("password"),
            F.coalesce(F.col("role"), F.lit("member")).alias("role")), out, "candidates", epoch, attempt)
        write_epoch(judged.where(final.isNotNull()).select("request_id", "username", final.alias("reject_reason")),
                    out, "refused", epoch, attempt)
        _commit_epoch(spark, out, epoch, attempt)

    _run(_requests(stream_table(spark, root, "signup_requests", max_files)), out, handle)


def signups_view(spark: SparkSession, out: str) -> DataFrame:
    cand = read_epochs(spark, out, "candidates", _CANDIDATE_COLUMNS).drop(_EPOCH).dropDuplicates(["request_id"])
    winners = cand.groupBy("username").agg(F.min("request_id").alias("request_id"))
    return cand.join(winners, ["username", "request_id"]).select("request_id", "username", "password", "role")


def signup_users_view(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The users table after the stream: stored accounts plus accepted sign-ups."""
    users = read_tables(spark, root).users
    return users.unionByName(signups_view(spark, out).drop("request_id"))


# --- status changes ----------------------------------------------------------------------------

_ALLOWED_COLUMNS = ("request_id bigint, message_id bigint, requested_at timestamp_ntz, task_id bigint, new_status string, "
                    "stored_status string")


def stream_status_changes(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> None:
    """Judge status changes as they arrive and keep the allowed ones as rows.

    Permission, existence and domain depend on the stored tables only. What a
    change replaces depends on every other change to its task, late ones
    included, so that is worked out when the changes are read
    (:func:`status_changes_view`). A batch thus costs what it holds, however
    many changes its tasks have had. Every allowed request gets a message id of
    its own at once, which stays when late requests arrive; a request without
    effect leaves its id unused.
    """
    t = read_tables(spark, root)
    start = {"message_id": store.last_ids(spark, root)["messages"]}

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = _new_attempt()
        judged = workflow.judge_status_changes(t, batch)
        write_epoch(judged.where(F.col("reject_reason").isNotNull()).select("request_id", "actor", "task_id", "reject_reason"),
                    out, "refused", epoch, attempt)
        ids = _ledger_before(spark, out, epoch, start)
        allowed = (judged.where(F.col("reject_reason").isNull()).select("request_id", "requested_at", "task_id", "new_status")
                   .join(t.tasks.select("task_id", F.col("status").alias("stored_status")), "task_id"))
        written = write_epoch(number_rows(allowed, ["request_id"], ids["message_id"] + 1, "message_id"), out, "allowed", epoch, attempt)
        _commit_epoch(spark, out, epoch, attempt, {"message_id": max_value(written, "message_id", ids["message_id"])})

    _run(_requests(stream_table(spark, root, "status_changes", max_files)), out, handle)


def status_changes_view(spark: SparkSession, out: str) -> DataFrame:
    """The changes that took effect, each with the status it replaced, in request order per task."""
    allowed = read_epochs(spark, out, "allowed", _ALLOWED_COLUMNS).drop(_EPOCH)
    stored = allowed.groupBy("task_id").agg(F.min_by("stored_status", "request_id").alias("status"))
    chained = workflow.status_chain(allowed, stored).where(F.col("new_status") != F.col("old_status"))
    return chained.select("request_id", "message_id", "task_id", "old_status", "new_status",
                          X.status_change_text("old_status", "new_status").alias("message"), F.col("requested_at").alias("timestamp"))


def status_tasks_view(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The tasks table with each task's last applied status."""
    final = (read_epochs(spark, out, "allowed", _ALLOWED_COLUMNS).groupBy("task_id")
             .agg(F.max_by("new_status", "request_id").alias("_new")))
    return (read_tables(spark, root).tasks.join(final, "task_id", "left")
            .withColumn("status", F.coalesce("_new", "status")).select(*schemas.TASKS.fieldNames()))


def publish_status_changes(spark: SparkSession, root: str, out: str) -> None:
    """Make a finished stream's statuses and audit messages part of the store at ``root``; a second call does nothing.

    Later changes need a new ``out``, as they start from the published statuses.
    """
    applied = status_changes_view(spark, out)
    notes = applied.select("message_id", "task_id", F.lit(schemas.SYSTEM_SENDER).alias("sender"), "message", "timestamp",
                           F.lit("system").alias("message_type"))
    _publish(spark, root, out, {"tasks": status_tasks_view(spark, root, out),
                                "messages": read_tables(spark, root).messages.unionByName(notes)})


def publish_message_posts(spark: SparkSession, root: str, out: str) -> None:
    """Append a finished stream's accepted posts to the messages of the store at ``root``; a second call does nothing."""
    posts = message_posts_view(spark, out).select(*schemas.MESSAGES.fieldNames())
    _publish(spark, root, out, {"messages": read_tables(spark, root).messages.unionByName(posts)})


def publish_task_requests(spark: SparkSession, root: str, out: str) -> None:
    """Add a finished stream's tasks and assignments to the store at ``root``; a second call does nothing."""
    t, created = read_tables(spark, root), task_requests_view(spark, out)
    pairs = created.select("task_id", F.explode("assigned_to").alias("assigned_to"))
    _publish(spark, root, out, {"tasks": t.tasks.unionByName(created.select(*schemas.TASKS.fieldNames())),
                                "task_assignments": t.task_assignments.unionByName(pairs)})


def publish_signups(spark: SparkSession, root: str, out: str) -> None:
    """Add a finished stream's accounts to the users of the store at ``root``; a second call does nothing."""
    _publish(spark, root, out, {"users": signup_users_view(spark, root, out)})


def _publish(spark: SparkSession, root: str, out: str, tables: dict[str, DataFrame]) -> None:
    if any(info.get("stream") == out for info in store.history(spark, root)):
        return
    target = store.version_root(root, "stream")
    for name, df in tables.items():
        store.write_table(df, target, name)
    store.publish(spark, root, target, list(tables), {"stream": out})


# --- live thread statistics --------------------------------------------------------------------

_THREAD_COLUMNS = ("task_id bigint, messages bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
                   "writers bigint, last_sender string, system_messages bigint")


def live_thread_stats(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> None:
    """Per-thread counters kept in streaming state, emitted as they change.

    Counts, extremes and the latest (timestamp, id, sender) merge in any
    arrival order, so late rows update their thread correctly; distinct
    writers are kept as a set per thread. The state store checkpoint makes a
    replayed batch start from the state before it, so no message counts twice.
    """
    not_system = F.col("sender") != schemas.SYSTEM_SENDER
    counters = (stream_table(spark, root, "messages", max_files).where(F.col("task_id").isNotNull())
                .groupBy("task_id")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"),
                     F.size(F.collect_set(F.when(not_system, F.col("sender")))).cast("bigint").alias("writers"),
                     F.max(F.struct("timestamp", "message_id", "sender")).alias("_last"),
                     F.sum(F.when(not_system, 0).otherwise(1)).cast("bigint").alias("system_messages"))
                .select("task_id", "messages", "first_at", "last_at", "writers",
                        F.col("_last.sender").alias("last_sender"), "system_messages"))

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = _new_attempt()
        write_epoch(batch, out, "threads", epoch, attempt)
        _commit_epoch(spark, out, epoch, attempt)

    _run(counters, out, handle, "update", reused=False)


def thread_stats_view(spark: SparkSession, out: str) -> DataFrame:
    rows = _latest_per_key(read_epochs(spark, out, "threads", _THREAD_COLUMNS), ["task_id"])
    return rows.select("task_id", "messages", "first_at", "last_at", "writers", "last_sender", "system_messages")


# --- hourly login failures ---------------------------------------------------------------------

_HOURLY_COLUMNS = "username string, window_start timestamp_ntz, failures bigint, attempts bigint"


def hourly_login_failures(spark: SparkSession, root: str, out: str, max_files: int | None = None,
                          lateness: str = "48 hours") -> None:
    """Failed logins per name and clock hour of the attempt, late rows included.

    The event time is the zone-less attempt time read as UTC, so hours are
    the stored wall-clock hours. Re-deliveries are dropped within the
    watermark; rows later than ``lateness`` behind the newest seen may be
    ignored, which bounds the state kept per hour.
    """
    users = read_tables(spark, root).users
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, requested_at)")
    attempts = (stream_table(spark, root, "login_attempts", max_files)
                .where(F.col("request_id").isNotNull() & F.col("requested_at").isNotNull()
                       & F.col("username").isNotNull())
                .withColumn("_event", F.timestamp_micros(micros))
                .withWatermark("_event", lateness)
                .dropDuplicatesWithinWatermark(["request_id"]))
    judged = _judge_stream(users, attempts)
    hourly = (judged.groupBy("username", F.window("_event", "1 hour").alias("w"))
              .agg(F.sum(F.when(F.col("authenticated"), 0).otherwise(1)).cast("bigint").alias("failures"),
                   F.count(F.lit(1)).alias("attempts"))
              .select("username",
                      F.expr(f"timestampadd(MICROSECOND, unix_micros(w.start), {_EPOCH_NTZ})").alias("window_start"),
                      "failures", "attempts"))

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = _new_attempt()
        write_epoch(batch, out, "hours", epoch, attempt)
        _commit_epoch(spark, out, epoch, attempt)

    _run(hourly, out, handle, "update", reused=False)


def _judge_stream(users: DataFrame, attempts: DataFrame) -> DataFrame:
    stored = users.select(F.col("username").alias("_u"), F.col("password").alias("_p"))
    digest = X.password_digest("password")
    return (attempts.join(stored, (F.col("username") == F.col("_u")) & (digest == F.col("_p")), "left")
            .select("request_id", "username", "_event", F.col("_u").isNotNull().alias("authenticated")))


def hourly_failures_view(spark: SparkSession, out: str) -> DataFrame:
    rows = _latest_per_key(read_epochs(spark, out, "hours", _HOURLY_COLUMNS), ["username", "window_start"])
    return rows.where(F.col("failures") > 0).select("username", "window_start", "failures", "attempts")


# --- live user task counters -------------------------------------------------------------------

_LIVE_COLUMNS = "kind string, task_id bigint, value string, request_id bigint"


def live_user_task_stats(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> None:
    """Follow tasks, assignments and raw status changes as files arrive for any of them.

    The three streams run as one query, so their progress is kept together.
    Rows are stored as they come; the counters are worked out from them when read.
    """
    none = F.lit(None).cast("bigint")
    changes = stream_table(spark, root, "status_changes", max_files).where("request_id IS NOT NULL AND new_status IS NOT NULL")
    merged = (stream_table(spark, root, "tasks", max_files)
              .select(F.lit("task").alias("kind"), "task_id", F.col("status").alias("value"), none.alias("request_id"))
              .unionByName(stream_table(spark, root, "task_assignments", max_files)
                           .select(F.lit("assignment").alias("kind"), "task_id", F.col("assigned_to").alias("value"), none.alias("request_id")))
              .unionByName(changes.select(F.lit("change").alias("kind"), "task_id", F.col("new_status").alias("value"), "request_id")))

    def handle(batch: DataFrame, epoch: int) -> None:
        attempt = _new_attempt()
        write_epoch(batch, out, "rows", epoch, attempt)
        _commit_epoch(spark, out, epoch, attempt)

    _run(merged, out, handle, reused=False)


def user_task_stats_view(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Per-user counters from all rows streamed so far.

    A task has the status of its change with the highest request id, or else
    that of its latest row.
    """
    rows = read_epochs(spark, out, "rows", _LIVE_COLUMNS)
    tasks = (rows.where("kind <> 'assignment'").groupBy("task_id")
             .agg(F.max(F.when(F.col("kind") == "change", F.struct("request_id", "value"))).alias("change"),
                  F.max(F.when(F.col("kind") == "task", F.struct(_EPOCH, "value"))).alias("row"))
             # Changes to a task that has not arrived wait for it.
             .where("row IS NOT NULL")
             .select("task_id", F.coalesce("change.value", "row.value").alias("status")))
    pairs = rows.where("kind = 'assignment'").select("task_id", F.col("value").alias("assigned_to"))
    return stats.user_task_stats(read_tables(spark, root).with_table("tasks", tasks).with_table("task_assignments", pairs))


# --- entry points taking (spark, root) ---------------------------------------------------------

def run_message_posts(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_root(spark, "stream_message_posts")
    stream_message_posts(spark, root, out)
    return message_posts_view(spark, out)


def run_task_requests(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_root(spark, "stream_task_requests")
    stream_task_requests(spark, root, out)
    return task_requests_view(spark, out)


def run_signups(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_root(spark, "stream_signups")
    stream_signups(spark, root, out)
    return signups_view(spark, out)


def run_status_changes(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_root(spark, "stream_status_changes")
    stream_status_changes(spark, root, out)
    return status_changes_view(spark, out)


def run_thread_stats(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_root(spark, "live_thread_stats")
    live_thread_stats(spark, root, out)
    return thread_stats_view(spark, out)


def run_hourly_login_failures(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_root(spark, "hourly_login_failures")
    hourly_login_failures(spark, root, out)
    return hourly_failures_view(spark, out)


def run_user_task_stats(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_root(spark, "live_user_task_stats")
    live_user_task_stats(spark, root, out)
    return user_task_stats_view(spark, root, out)



HOURLY_LOGIN_FAILURES_SQL = """
WITH a AS (SELECT DISTINCT request_id, requested_at, username, password FROM login_attempts
           WHERE username IS NOT NULL),
j AS (
  SELECT a.username, date_trunc('hour', a.requested_at) AS window_start, u.username IS NOT NULL AS ok
  FROM a LEFT JOIN users u ON u.username = a.username AND u.password = sha256(a.password)
)
SELECT username, window_start, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures,
       CAST(count(*) AS BIGINT) AS attempts
FROM j GROUP BY username, window_start HAVING count(*) FILTER (WHERE NOT ok) > 0
"""

LIVE_USER_TASK_STATS_SQL = """
WITH w AS (SELECT task_id, arg_max(new_status, request_id) AS s FROM status_changes
           WHERE new_status IS NOT NULL AND request_id IS NOT NULL GROUP BY task_id),
nt AS (SELECT t.task_id, coalesce(w.s, t.status) AS status FROM tasks t LEFT JOIN w ON w.task_id = t.task_id),
c AS (
  SELECT a.assigned_to AS username, count(*) AS total,
         sum(CASE WHEN nt.status = 'completed' THEN 1 ELSE 0 END) AS completed,
         sum(CASE WHEN nt.status = 'in_progress' THEN 1 ELSE 0 END) AS in_progress,
         sum(CASE WHEN nt.status = 'pending' THEN 1 ELSE 0 END) AS pending,
         sum(CASE WHEN nt.status = 'followup_needed' THEN 1 ELSE 0 END) AS followup_needed
  FROM task_assignments a JOIN nt ON nt.task_id = a.task_id GROUP BY a.assigned_to
)
SELECT u.username, CAST(coalesce(c.total, 0) AS BIGINT) AS total, CAST(c.completed AS BIGINT) AS completed,
       CAST(c.in_progress AS BIGINT) AS in_progress, CAST(c.pending AS BIGINT) AS pending,
       CAST(c.followup_needed AS BIGINT) AS followup_needed
FROM users u LEFT JOIN c ON c.username = u.username
"""
