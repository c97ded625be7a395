"""Streaming jobs give the batch result across micro-batches and restarts.

Each feed is split into files delivered high request ids first, so lower ids
arrive late, and one file repeats rows of another (re-delivery). The stream
runs one file per micro-batch, stops, and restarts on the same checkpoint
after more files arrive.
"""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from edge_rows import edge_tables, requests
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.operators import accounts, workflow
from tasksmith.sources.tables import read_requests, read_tables
from tasksmith.streaming import jobs as streams

STORED = ["users", "tasks", "task_assignments", "messages"]


def _stage(source: Path, root: Path, feed: str, parts: int) -> list[Path]:
    """Copy stored tables to ``root``; return the feed cut into ``parts`` files, latest ids first."""
    root.mkdir(parents=True, exist_ok=True)
    for name in STORED:
        shutil.copy(source / f"{name}.parquet", root / f"{name}.parquet")
    table = pq.read_table(source / f"{feed}.parquet")
    order = pc.sort_indices(table, sort_keys=[("request_id", "descending")])
    table = table.take(order)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1:
            chunk = pa_concat(chunk, table.slice(0, 5))  # re-delivered rows
        path = root.parent / f"{feed}-part-{i}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    (root / f"{feed}.parquet").mkdir()
    return files


def pa_concat(a, b):
    import pyarrow as pa

    return pa.concat_tables([a, b])


def _deliver(root: Path, feed: str, files: list[Path]) -> None:
    for f in files:
        shutil.copy(f, root / f"{feed}.parquet" / f.name)


@pytest.fixture()
def staged(tmp_path, data_dir):
    def make(feed: str):
        root = tmp_path / "root"
        files = _stage(data_dir / "odd", root, feed, 3)
        return root, files
    return make


def _restarted(spark, run, root: Path, feed: str, files, out: str):
    _deliver(root, feed, files[:2])
    run(spark, str(root), out, max_files=1)
    _deliver(root, feed, files[2:])
    run(spark, str(root), out, max_files=1)


def _without(df, col):
    return sorted(tuple(r) for r in df.drop(col).collect())


def test_status_changes_chain_across_restarts(spark, staged, tmp_path, data_dir):
    root, files = staged("status_changes")
    out = str(tmp_path / "out")
    _restarted(spark, streams.stream_status_changes, root, "status_changes", files, out)
    got = streams.status_changes_view(spark, out)
    odd = str(data_dir / "odd")
    want = workflow.change_status_audited(read_tables(spark, odd), read_requests(spark, odd, "status_changes"))
    assert _without(got, "message_id") == _without(want.accepted, "message_id")
    ids = [r["message_id"] for r in got.collect()]
    start = read_tables(spark, odd).messages.agg(F.max("message_id")).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > start
    final = {r["task_id"]: r["status"] for r in streams.status_tasks_view(spark, str(root), out).collect()}
    assert final == {r["task_id"]: r["status"] for r in want.tables.tasks.collect()}


def test_signups_lowest_id_wins_across_batches(spark, staged, tmp_path, data_dir):
    root, files = staged("signup_requests")
    out = str(tmp_path / "out")
    _restarted(spark, streams.stream_signups, root, "signup_requests", files, out)
    odd = str(data_dir / "odd")
    accepted, _, _ = accounts.register_users(read_tables(spark, odd).users, read_requests(spark, odd, "signup_requests"))
    assert sorted(streams.signups_view(spark, out).collect()) == sorted(accepted.collect())


def test_posts_and_tasks_apply_once(spark, staged, tmp_path, data_dir):
    odd = str(data_dir / "odd")
    root, files = staged("message_posts")
    out = str(tmp_path / "posts")
    _restarted(spark, streams.stream_message_posts, root, "message_posts", files, out)
    want = workflow.post_messages(read_tables(spark, odd), read_requests(spark, odd, "message_posts")).accepted
    got = streams.message_posts_view(spark, out)
    assert _without(got, "message_id") == _without(want, "message_id")
    assert got.select("message_id").distinct().count() == got.count()


def test_task_requests_apply_once(spark, tmp_path, data_dir):
    odd = str(data_dir / "odd")
    root = tmp_path / "root"
    files = _stage(data_dir / "odd", root, "task_requests", 3)
    out = str(tmp_path / "tasks")
    _restarted(spark, streams.stream_task_requests, root, "task_requests", files, out)
    want = workflow.create_tasks(read_tables(spark, odd), read_requests(spark, odd, "task_requests")).accepted
    got = streams.task_requests_view(spark, out)
    assert _without(got, "task_id") == _without(want, "task_id")
    assert got.select("task_id").distinct().count() == got.count()


def test_uncommitted_attempts_are_ignored(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, "a")], "task_id bigint, status string")
    streams.write_epoch(rows, out, "task_status", 0, "a1")
    streams._commit_epoch(spark, out, 0, "a1")
    # A stopped attempt at the next micro-batch leaves files but no commit.
    streams.write_epoch(spark.createDataFrame([(1, "b")], "task_id bigint, status string"), out, "task_status", 1, "a2")
    got = streams.read_epochs(spark, out, "task_status", "task_id bigint, status string").collect()
    assert [(r["task_id"], r["status"], r["epoch"]) for r in got] == [(1, "a", 0)]


def _time_ordered_parts(source: Path, root: Path, feed: str, parts: int) -> list[Path]:
    """Stored tables copied; the feed cut into time-ordered files, last one repeating rows."""
    root.mkdir(parents=True, exist_ok=True)
    for name in STORED:
        shutil.copy(source / f"{name}.parquet", root / f"{name}.parquet")
    table = pq.read_table(source / f"{feed}.parquet")
    table = table.filter(pc.is_valid(table["requested_at"]))
    table = table.take(pc.sort_indices(table, sort_keys=[("requested_at", "ascending")]))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1:
            chunk = pa_concat(chunk, chunk.slice(0, 5))
        path = root.parent / f"{feed}-t{i}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    (root / f"{feed}.parquet").mkdir()
    return files


def test_hourly_failures_across_restarts(spark, tmp_path, data_dir):
    from edge_rows import duckdb_rows, spark_rows

    root = tmp_path / "root"
    files = _time_ordered_parts(data_dir / "odd", root, "login_attempts", 3)
    out = str(tmp_path / "out")
    _restarted(spark, streams.hourly_login_failures, root, "login_attempts", files, out)
    got = spark_rows(streams.hourly_failures_view(spark, out))
    odd = data_dir / "odd"
    sql = streams.HOURLY_LOGIN_FAILURES_SQL.replace(
        "FROM login_attempts",
        "FROM (SELECT * FROM login_attempts WHERE requested_at IS NOT NULL AND request_id IS NOT NULL)")
    assert got == duckdb_rows(odd, sql)


@pytest.mark.parametrize("feed,run,view", [
    ("message_posts", streams.stream_message_posts, streams.message_posts_view),
    ("task_requests", streams.stream_task_requests, streams.task_requests_view),
    ("signup_requests", streams.stream_signups, streams.signups_view),
    ("status_changes", streams.stream_status_changes, streams.status_changes_view),
    ("messages", streams.live_thread_stats, streams.thread_stats_view),
    ("login_attempts", streams.hourly_login_failures, streams.hourly_failures_view),
])
def test_a_micro_batch_that_comes_again_changes_nothing(spark, tmp_path, data_dir, feed, run, view):
    root, out = tmp_path / "root", str(tmp_path / "out")
    root.mkdir()
    for name in {*STORED, feed}:
        shutil.copy(data_dir / "odd" / f"{name}.parquet", root / f"{name}.parquet")
    table = pq.read_table(root / f"{feed}.parquet")
    (root / f"{feed}.parquet").rename(root / "whole")
    (root / f"{feed}.parquet").mkdir()
    pq.write_table(table, root / f"{feed}.parquet" / "part-0.parquet")
    run(spark, str(root), out)
    before = sorted(map(repr, view(spark, out).collect()))
    # As if the query had stopped after our commit and before Spark's.
    last = max(p for p in (tmp_path / "out" / "_checkpoint" / "commits").iterdir() if p.name.isdigit())
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    run(spark, str(root), out)
    assert before and sorted(map(repr, view(spark, out).collect())) == before


def test_an_assignment_in_a_later_file_changes_the_counters(spark, tmp_path):
    root, out = tmp_path / "root", str(tmp_path / "out")
    for name, df in edge_tables(spark).items():
        df.write.parquet(str(root / f"{name}.parquet"))
    requests(spark, "status_changes", []).write.parquet(str(root / "status_changes.parquet"))

    def counters(name: str) -> tuple:
        streams.live_user_task_stats(spark, str(root), out)
        return tuple(streams.user_task_stats_view(spark, str(root), out).where(F.col("username") == name).first())[1:]

    before = counters("di")
    spark.createDataFrame([(50, "New", "t", "ada", None, "pending", None)], schemas.TASKS).write.mode("append").parquet(str(root / "tasks.parquet"))
    spark.createDataFrame([(50, "di")], schemas.TASK_ASSIGNMENTS).write.mode("append").parquet(str(root / "task_assignments.parquet"))
    # Counters are total, completed, in_progress, pending and followup_needed.
    assert counters("di") == (before[0] + 1, before[1] or 0, before[2] or 0, (before[3] or 0) + 1, before[4] or 0)
    requests(spark, "status_changes", [(1, "2024-01-10T10:00:00", "x", 50, "completed")]).write.mode("append").parquet(str(root / "status_changes.parquet"))
    assert counters("di") == (before[0] + 1, (before[1] or 0) + 1, before[2] or 0, before[3] or 0, before[4] or 0)


def test_streamed_changes_reach_the_store_once(spark, tmp_path):
    root, out = str(tmp_path / "root"), str(tmp_path / "out")
    for name, df in edge_tables(spark).items():
        df.write.parquet(f"{root}/{name}.parquet")
    rows = [(2, "2024-01-10T10:00:00", "ada", 1, "completed"), (3, "2024-01-10T10:01:00", "ops", 1, "pending"), (4, "2024-01-10T10:02:00", "ada", 1, "completed")]
    for part in (rows, [rows[1], (1, "2024-01-10T11:00:00", "ada", 1, "in_progress")]):
        requests(spark, "status_changes", part).write.mode("append").parquet(f"{root}/status_changes.parquet")
        streams.stream_status_changes(spark, root, out)
    # The late request comes first in its task's chain; the one refused twice is kept once.
    assert sorted((r["request_id"], r["old_status"]) for r in streams.status_changes_view(spark, out).collect()) == [(1, "pending"), (2, "in_progress")]
    assert streams.read_epochs(spark, out, "refused", "request_id bigint").count() == 1
    for _ in range(2):
        streams.publish_status_changes(spark, root, out)
    t = read_tables(spark, root)
    assert t.tasks.where("task_id = 1").first()["status"] == "completed"
    assert t.messages.count() == 8 and t.messages.select("message_id").distinct().count() == 8
