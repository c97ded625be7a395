"""Write jobs: each reads a storage root, writes its results to a fresh folder
under the shared work folder (``spark.checkpoint.dir``), commits it, and
returns the job's result read back from what was written.

Reading back cuts the lineage of the written result, so later steps never
recompute the job, and proves the written copy is the one reported.

With ``publish`` the new tables also become the current ones of the store at
``root``: every later job reads them, and their ids are never issued again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tasksmith import schemas
from tasksmith.operators import accounts, diff, replay, workflow
from tasksmith.operators.ranking import max_value
from tasksmith.plans.reports import iso_text
from tasksmith.plans.upkeep import REPLAYED_FEEDS
from tasksmith.session import fresh_root
from tasksmith.sources import store
from tasksmith.sources.tables import read_requests, read_table, read_tables, table_path, version_info


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _out(spark: SparkSession, root: str, label: str, publish: bool) -> str:
    return store.version_root(root, label) if publish else fresh_root(spark, label)


def _finish(spark: SparkSession, root: str, out: str, changed: list[str], info: dict, publish: bool) -> None:
    if publish:
        store.publish(spark, root, out, changed, info)
    else:
        store.commit(spark, out, info)


def _write_all(spark: SparkSession, label: str, outputs: dict[str, DataFrame], info: dict, root: str = "",
               publish: bool = False) -> str:
    """Write every output; with ``publish``, those named like stored tables become current."""
    out = _out(spark, root, label, publish)
    for name, df in outputs.items():
        store.write_table(df, out, name)
    _finish(spark, root, out, [name for name in outputs if name in schemas.STORED], info, publish)
    return out


def _write_result(spark: SparkSession, root: str, label: str, result: workflow.WriteResult, changed: list[str],
                  publish: bool) -> DataFrame:
    """Write accepted rows first, then new tables and refusals, then commit; returns the accepted rows."""
    out = _out(spark, root, label, publish)
    store.write_table(result.accepted, out, "accepted")
    for name in changed:
        store.write_table(result.tables.get(name), out, name)
    store.write_table(result.refused, out, "refused")
    accepted = _read(spark, out, "accepted")
    info = {}
    if result.prior_task_id is not None:
        info["last_task_id"] = max_value(accepted, "task_id", result.prior_task_id)
    if result.prior_message_id is not None:
        info["last_message_id"] = max_value(accepted, "message_id", result.prior_message_id)
    _finish(spark, root, out, changed, info, publish)
    return accepted


def _issued(spark: SparkSession, root: str) -> dict[str, int]:
    """Last issued ids that the store recorded; none for plain tables, whose largest ids then count."""
    return version_info(spark, root).get("last_ids", {})


def create_tasks(spark: SparkSession, root: str, publish: bool = False) -> DataFrame:
    result = workflow.create_tasks(read_tables(spark, root), read_requests(spark, root, "task_requests"),
                                   _issued(spark, root).get("tasks"))
    return _write_result(spark, root, "create_tasks", result, ["tasks", "task_assignments"], publish)


def self_assign_tasks(spark: SparkSession, root: str, publish: bool = False) -> DataFrame:
    ids = _issued(spark, root)
    result = workflow.self_assign_tasks(read_tables(spark, root), read_requests(spark, root, "self_assign_requests"),
                                        ids.get("tasks"), ids.get("messages"))
    return _write_result(spark, root, "self_assign_tasks", result, ["tasks", "task_assignments", "messages"], publish)


def change_status_audited(spark: SparkSession, root: str, publish: bool = False) -> DataFrame:
    result = workflow.change_status_audited(read_tables(spark, root), read_requests(spark, root, "status_changes"),
                                            _issued(spark, root).get("messages"))
    return _write_result(spark, root, "change_status_audited", result, ["tasks", "messages"], publish)


def post_messages(spark: SparkSession, root: str, publish: bool = False) -> DataFrame:
    result = workflow.post_messages(read_tables(spark, root), read_requests(spark, root, "message_posts"),
                                    _issued(spark, root).get("messages"))
    return _write_result(spark, root, "post_messages", result, ["messages"], publish)


def register_users(spark: SparkSession, root: str, publish: bool = False) -> DataFrame:
    users = read_table(spark, root, "users")
    accepted, new_users, refused = accounts.register_users(users, read_requests(spark, root, "signup_requests"))
    out = _write_all(spark, "register_users", {"accepted": accepted, "refused": refused, "users": new_users}, {}, root, publish)
    return _read(spark, out, "accepted")


def set_task_status(spark: SparkSession, root: str, publish: bool = False) -> DataFrame:
    new_tasks = workflow.set_task_status(read_table(spark, root, "tasks"), read_table(spark, root, "status_changes"))
    out = _write_all(spark, "set_task_status", {"tasks": new_tasks}, {}, root, publish)
    return read_table(spark, out, "tasks")


def seed_users(spark: SparkSession, root: str, seeds: list[tuple[str, str, str]], publish: bool = False) -> DataFrame:
    """Add the accounts (name, password, role) whose names are free."""
    new_users = accounts.seed_users(read_table(spark, root, "users"), seeds)
    out = _write_all(spark, "seed_users", {"users": new_users}, {}, root, publish)
    return read_table(spark, out, "users")


def apply_changes(spark: SparkSession, root: str, last_task_id: int | None = None, publish: bool = False) -> DataFrame:
    """Merge the grid edits into tasks; a refused change set writes no table and returns tasks as stored."""
    tasks = read_table(spark, root, "tasks")
    try:
        merged = diff.apply_changes(tasks, read_table(spark, root, "task_edits"), ["task_id"], "tasks",
                                    last_id=last_task_id or _issued(spark, root).get("tasks"), id_column="task_id")
    except diff.ChangeRefused as refused:
        _write_all(spark, "apply_changes", {}, {"refused": str(refused)})
        return tasks
    out = _write_all(spark, "apply_changes", {"tasks": merged.table},
                     {"deleted": merged.deleted, "updated": merged.updated, "inserted": merged.inserted}, root, publish)
    return read_table(spark, out, "tasks")


def insert_rows(spark: SparkSession, root: str, last_task_id: int | None = None, publish: bool = False) -> DataFrame:
    """Insert the editor's new rows (null task_id) into tasks with fresh ids."""
    tasks = read_table(spark, root, "tasks")
    new_rows = read_table(spark, root, "task_edits").where("task_id IS NULL")
    try:
        res = diff.insert_rows(tasks, new_rows, "tasks", "task_id", last_id=last_task_id or _issued(spark, root).get("tasks"))
    except diff.ChangeRefused as refused:
        _write_all(spark, "insert_rows", {}, {"refused": str(refused), "rows_affected": 0})
        return tasks
    out = _write_all(spark, "insert_rows", {"tasks": res.table}, {"rows_affected": res.inserted}, root, publish)
    return read_table(spark, out, "tasks")


def update_where(spark: SparkSession, root: str, predicate: str = "status = 'blocked'",
                 assignments: dict[str, str] | None = None, table: str = "tasks", publish: bool = False) -> DataFrame:
    res = diff.update_where(read_table(spark, root, table), table, predicate, assignments or {"status": "'followup_needed'"})
    out = _write_all(spark, "update_where", {table: res.table}, {"rows_affected": res.rows_affected}, root, publish)
    return read_table(spark, out, table)


def delete_where(spark: SparkSession, root: str, predicate: str = "message_type <> 'user'",
                 table: str = "messages", publish: bool = False) -> DataFrame:
    res = diff.delete_where(read_table(spark, root, table), predicate)
    out = _write_all(spark, "delete_where", {table: res.table}, {"rows_affected": res.rows_affected}, root, publish)
    return read_table(spark, out, table)


def iso_text_export(spark: SparkSession, root: str) -> DataFrame:
    """Tasks with ISO date/time text, written as JSON Lines for text-based tools.

    JSON keeps every text value exactly (white space, empty text, quotes and
    line breaks), which a CSV round trip does not.
    """
    out = fresh_root(spark, "iso_text_export")
    iso_text(read_table(spark, root, "tasks")).write.mode("errorifexists").json(f"{out}/tasks_text")
    store.commit(spark, out, {"format": "json"})
    schema = ("task_id bigint, title string, description string, assigned_by string, due_date_text string, "
              "status string, created_at_text string")
    return spark.read.schema(schema).json(f"{out}/tasks_text")


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Replay all write feeds in global order; write the final tables and the request log."""
    result = replay.replay_request_log(read_tables(spark, root),
                                       {name: read_requests(spark, root, name) for name in REPLAYED_FEEDS})
    outputs = {"request_log": result.log, **dict(result.tables.items())}
    out = _write_all(spark, "replay_request_log", outputs, {"feeds": REPLAYED_FEEDS})
    return _read(spark, out, "request_log")


def ingest_request_feeds(spark: SparkSession, root: str) -> DataFrame:
    return store.stage_feeds(spark, root, fresh_root(spark, "staged_feeds"))


def init_tables(spark: SparkSession, root: str) -> DataFrame:
    return store.init_tables(spark, root)


def snapshot_tables(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2026, 12, 31, 23, 59),
                    snapshots: str | None = None) -> DataFrame:
    """Back up the tables under ``snapshots``, named for the time ``at``; fails if that backup exists.

    Without a folder for backups, a fresh one is made for this run.
    """
    return store.snapshot_tables(spark, root, snapshots or fresh_root(spark, "snapshots"), at)


def restore_snapshot(spark: SparkSession, root: str, snapshots: str, name: str) -> DataFrame:
    """Make the backup ``name`` under ``snapshots`` the current tables of the store at ``root``."""
    return store.restore_snapshot(spark, snapshots, name, root)


INGEST_REQUEST_FEEDS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT request_id) FILTER (WHERE request_id IS NOT NULL AND requested_at IS NOT NULL) AS BIGINT)
         AS rows_kept,
       CAST(count(*) - count(DISTINCT request_id) FILTER (WHERE request_id IS NOT NULL AND requested_at IS NOT NULL)
            - count(*) FILTER (WHERE request_id IS NULL OR requested_at IS NULL) AS BIGINT) AS repeats_dropped,
       CAST(count(*) FILTER (WHERE request_id IS NULL OR requested_at IS NULL) AS BIGINT) AS quarantined
FROM {feed}""" for feed in ["signup_requests", "login_attempts", "task_requests", "self_assign_requests",
                            "status_changes", "message_posts", "access_checks"])

_COUNTS_SQL = """
SELECT 'users' AS table_name, count(*) AS n FROM users
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'task_assignments', count(*) FROM task_assignments
UNION ALL SELECT 'messages', count(*) FROM messages
"""

SNAPSHOT_TABLES_SQL = f"""
SELECT table_name, 'backup_20261231_235900' AS snapshot_name, CAST(n AS BIGINT) AS row_count FROM ({_COUNTS_SQL})
"""

# On a root where all four tables exist, nothing is created.
INIT_TABLES_SQL = f"SELECT table_name, false AS created, CAST(n AS BIGINT) AS row_count FROM ({_COUNTS_SQL})"
