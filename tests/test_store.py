"""One store that every job reads: published tables, ids that are never issued twice, restores, archive, weekly runs, text."""

from __future__ import annotations

import datetime as dt

import pytest
from edge_rows import DIGEST_ABC, edge_tables, plain, requests, ts

from tasksmith import schemas
from tasksmith.operators import audit, diff, workflow
from tasksmith.plans import reports, upkeep, writes
from tasksmith.sources import store
from tasksmith.sources.tables import current_root, read_table, read_tables, stored_paths, table_path


@pytest.fixture()
def live(spark, tmp_path):
    """A store with the hand-written tables and empty feeds."""
    root = str(tmp_path / "store")
    for name, df in edge_tables(spark).items():
        store.write_table(df, root, name)
    for name in schemas.FEED_ORDER + ["task_edits"]:
        store.write_table(spark.createDataFrame([], schemas.ALL_SCHEMAS[name]), root, name)
    return root


def replace_feed(spark, root: str, feed: str, rows: list[tuple]) -> None:
    out = store.version_root(root, "feed")
    store.write_table(requests(spark, feed, rows), out, feed)
    store.publish(spark, root, out, [feed])


def ids(df, column: str) -> list:
    return sorted(r[0] for r in df.select(column).collect())


def test_a_deleted_message_id_is_not_issued_again(spark, live):
    replace_feed(spark, live, "message_posts", [(1, "2024-02-01T10:00:00", 1, "ada", "hello", "user")])
    assert plain(writes.post_messages(spark, live, publish=True).collect(), "message_id") == [(7,)]
    assert ids(reports.task_thread(spark, live).where("message = 'hello'"), "message_id") == [7]
    writes.delete_where(spark, live, "message_id = 7", publish=True)
    assert ids(read_table(spark, live, "messages"), "message_id") == [1, 2, 3, 4, 5, 6]
    assert plain(writes.post_messages(spark, live, publish=True).collect(), "message_id") == [(8,)]


def test_jobs_without_publishing_leave_the_store_alone(spark, live):
    before = read_table(spark, live, "messages").count()
    writes.delete_where(spark, live, "true")
    assert read_table(spark, live, "messages").count() == before
    assert store.history(spark, live) == []


def test_merged_stores_keep_tasks_and_threads_apart(spark, live, tmp_path):
    other = store.open_store(spark, live, str(tmp_path / "other"))
    writes.delete_where(spark, other, "task_id = 1", "tasks", publish=True)
    out = store.version_root(other, "users")
    store.write_table(spark.createDataFrame([("ada", "x", "boss"), ("Ada ", "y", "member")], schemas.STORED["users"]), out, "users")
    store.publish(spark, other, out, ["users"])
    merged = str(tmp_path / "merged")
    rows = upkeep.merge_stores(spark, live, other, merged).collect()
    first, second, both = (read_tables(spark, root) for root in (live, other, merged))
    assert [r["username"] for r in rows if r["table_name"] == "users" and r["store"] == "B"] == ["Ada "]
    assert both.users.count() == first.users.count() + 1
    for name in ("tasks", "task_assignments", "messages"):
        mine = [r for r in rows if r["table_name"] == name]
        assert len(mine) == both.get(name).count() == first.get(name).count() + second.get(name).count()
        assert all(r["task_id"] == r["old_task_id"] for r in mine if r["store"] == "A")
    new = {(r["old_task_id"], r["task_id"]) for r in rows if r["store"] == "B" and r["table_name"] != "users"}
    assert len({old for old, _ in new}) == len({task for _, task in new}) == len(new)
    assert not {task for _, task in new if task is not None} & {r["task_id"] for r in rows if r["store"] == "A"}
    # The thread of the task that only the second store deleted does not land in another task.
    assert dict(new)[1] not in ids(both.tasks, "task_id")
    assert store.last_ids(spark, merged)["tasks"] >= max(task for _, task in new if task is not None)


def test_every_report_shows_a_restored_snapshot(spark, live, tmp_path):
    snapshots = str(tmp_path / "snapshots")
    writes.snapshot_tables(spark, live, dt.datetime(2026, 1, 2, 3, 4, 5), snapshots)
    board = sorted(reports.boss_task_board(spark, live).collect())
    writes.delete_where(spark, live, "task_id > 2", "tasks", publish=True)
    assert reports.boss_task_board(spark, live).count() == 2
    changes = upkeep.snapshot_changes(spark, live, snapshots, "backup_20260102_030405")
    assert sorted(plain(changes.collect(), "table_name", "change", "task_id")) == [("tasks", "bring_back", i) for i in (3, 4, 5)]
    writes.restore_snapshot(spark, live, snapshots, "backup_20260102_030405")
    assert sorted(reports.boss_task_board(spark, live).collect()) == board
    assert upkeep.snapshot_changes(spark, live, snapshots, "backup_20260102_030405").collect() == []
    assert upkeep.list_snapshots(spark, snapshots).count() == 1
    with pytest.raises(FileNotFoundError):
        upkeep.snapshot_changes(spark, live, snapshots, "backup_20260102_030406")


def test_status_batches_do_not_multiply_the_plan(spark, edge):
    sizes, tables = [], edge
    for i in range(10):
        row = (i + 1, "2024-01-10T10:00:00", "ada", 1 + i % 3, ["completed", "pending"][i % 2])
        tables = workflow.change_status_audited(tables, requests(spark, "status_changes", [row])).tables
        sizes.append(len(tables.tasks._jdf.queryExecution().optimizedPlan().toString().splitlines()))
    steps = [b - a for a, b in zip(sizes, sizes[1:])]
    assert max(steps) <= 2 * min(steps)


def test_keys_that_differ_between_two_states(spark):
    columns = "id long, name string, note string"
    same = [(1, "a", "x"), (None, "n", None), (2, None, "y"), (7, "k", "z"), (7, "k", "z")]
    now = spark.createDataFrame(same + [(3, "b", "new"), (4, "c", None), (None, "m", "1"), (5, "e", "e"), (5, "e", "e")], columns)
    then = spark.createDataFrame(same[:-1] + [(3, "b", "old"), (4, "c", ""), (6, "f", "f"), (6, "f", "f")], columns)
    got = sorted(map(tuple, diff.key_changes(now, then, ["id", "name"]).collect()), key=repr)
    assert got == sorted([("revert", 3, "b"), ("revert", 4, "c"), ("remove", None, "m"), ("remove", 5, "e"), ("bring_back", 6, "f")], key=repr)


def task(task_id, title="t", status="pending"):
    return (task_id, title, "d", "ada", dt.date(2024, 5, 1), status, ts("2024-01-01T00:00:00"))


def merged(spark, live_rows, edited, last_id=9):
    frames = [spark.createDataFrame(rows, schemas.TASKS) for rows in ([task(i) for i in range(1, 6)], edited, live_rows)]
    return diff.merge_edits(*frames, ["task_id"], "tasks", "task_id", last_id)


def test_a_grid_save_keeps_what_others_changed(spark):
    # Others closed task 1, deleted 2 and 4, and added 8. The session renamed 2 and 3, deleted 4 and 5 and added two rows.
    others = [task(1, status="completed"), task(3, status="completed"), task(5), task(8)]
    result = merged(spark, others, [task(1), task(2, "new"), task(3, "new"), task(20), task(None, "blank")])
    assert (result.deleted, result.updated, result.inserted) == (1, 1, 2)
    assert sorted(plain(result.table.collect(), "task_id", "title", "status")) == [
        (1, "t", "completed"), (3, "new", "pending"), (8, "t", "pending"), (20, "t", "pending"), (21, "blank", "pending")]
    assert ids(merged(spark, others, [task(i) for i in range(1, 6)] + [task(None)], last_id=30).table, "task_id")[-1] == 31


def test_a_grid_save_looks_for_its_changes_once(spark):
    table = merged(spark, [task(i) for i in range(1, 6)], [task(1, "new"), task(None, "blank")]).table
    assert "FullOuter" not in table._jdf.queryExecution().optimizedPlan().toString()


def test_ids_of_a_grid_save_are_above_all_that_it_has_seen(spark):
    # The session deletes task 5, which others deleted before, and adds equal rows without an id.
    result = merged(spark, [task(1)], [task(i) for i in range(1, 5)] + [task(None), task(None)], last_id=0)
    assert (result.deleted, result.updated, result.inserted) == (0, 0, 2) and ids(result.table, "task_id") == [1, 6, 7]


@pytest.mark.parametrize("edited", [
    [task(1), task(1, "twice")],  # the session repeats an id
    [task(i) for i in range(1, 6)] + [task(8)],  # an id that others have taken meanwhile
    [task(i) for i in range(1, 5)] + [(5, None, "d", "ada", dt.date(2024, 5, 1), "pending", ts("2024-01-01T00:00:00"))]])
def test_a_bad_grid_save_is_refused_whole(spark, live, edited):
    others = [task(i) for i in range(1, 6)] + [task(8)]
    with pytest.raises(diff.ChangeRefused):
        merged(spark, others, edited)
    before = sorted(map(repr, read_table(spark, live, "tasks").collect()))
    upkeep.merge_concurrent_edits(spark, live, spark.createDataFrame([], schemas.TASKS), spark.createDataFrame([task(1)], schemas.TASKS))
    assert sorted(map(repr, read_table(spark, live, "tasks").collect())) == before


def test_archived_rows_are_in_exactly_one_place(spark, live):
    out = store.version_root(live, "closed")
    rows = [(2, "Ship", "text", "bo", dt.date(2024, 2, 1), "completed", ts("2024-01-02T09:00:00")),
            (3, "Late", "text", "bo", dt.date(2024, 2, 1), "completed", ts("2024-03-01T00:00:00")),
            (4, "Open", "text", "bo", dt.date(2024, 2, 1), "Completed", ts("2024-01-01T00:00:00")), (None, *task(0)[1:5], "completed", ts("2024-01-01T00:00:00"))]
    store.write_table(spark.createDataFrame(rows, schemas.TASKS), out, "tasks")
    store.write_table(spark.createDataFrame([(2, None), (2, None), (2, "bo"), (None, "cy"), (99, "cy")], schemas.TASK_ASSIGNMENTS), out, "task_assignments")
    store.publish(spark, live, out, ["tasks", "task_assignments"])
    before = read_tables(spark, live)
    got = upkeep.archive_tasks(spark, live, "2024-02-01", live).collect()
    assert [tuple(r) for r in got] == [(2, ts("2024-01-02T10:00:00"), 3, 1)]
    for name in upkeep.ARCHIVED_TABLES:
        after = read_table(spark, live, name).unionByName(upkeep.archived(spark, live, name))
        assert sorted(map(repr, after.collect())) == sorted(map(repr, before.get(name).collect()))
    assert ids(upkeep.archived(spark, live, "tasks"), "task_id") == [2]
    assert upkeep.archive_tasks(spark, live, "2024-02-01", live).collect() == []
    assert plain(upkeep.archive_tasks(spark, live, "2024-03-02", live).collect(), "task_id") == [(3,)]
    assert ids(upkeep.archived(spark, live, "tasks"), "task_id") == [2, 3]


def test_weekly_runs_build_on_each_other(spark, live, tmp_path):
    # Two weeks of made-up requests: Sunday 7 and Monday 8 January 2024 lie in different ones.
    replace_feed(spark, live, "signup_requests", [(1, "2024-01-03T09:00:00", "new", "abc", "abc", None), (2, "2024-01-08T09:00:00", "new", "x", "x", None)])
    replace_feed(spark, live, "task_requests", [(1, "2024-01-07T23:59:59", "ada", "Build", "it", ["new"], dt.date(2024, 2, 1))])
    replace_feed(spark, live, "status_changes", [(1, "2024-01-08T00:00:00", "new", 6, "completed"), (2, "2024-01-09T00:00:00", "new", 6, "completed")])
    replace_feed(spark, live, "message_posts", [(1, "2024-01-05T00:00:00", 77, "ops", "to nobody", "system"), (2, "2024-01-10T00:00:00", 6, "new", "done", None)])
    work = str(tmp_path / "weekly")
    t = read_tables(spark, live)
    pairs = t.task_assignments.where("task_id IS NULL OR task_id <= 5").count()
    runs = [tuple(r) for r in upkeep.weekly_store_runs(spark, live, work).collect()]
    # The post to a task that does not exist is removed with the stored orphan, but its id 7 stays taken.
    assert runs == [(dt.date(2024, 1, 1), 3, 0, 0, 8, 6, pairs + 1, 5, 6, 7), (dt.date(2024, 1, 8), 2, 1, 1, 8, 6, pairs + 1, 7, 6, 9)]
    assert [tuple(r) for r in upkeep.weekly_store_runs(spark, live, work).collect()] == runs
    assert len([i for i in store.history(spark, work) if "run" in i]) == 2
    assert ids(read_table(spark, work, "messages"), "message_id") == [1, 2, 3, 4, 5, 8, 9]
    assert read_table(spark, work, "users").where("username = 'new'").first()["password"] == DIGEST_ABC
    refused = spark.read.parquet(f"{store.current_root(spark, work)}/refused.parquet")
    assert plain(refused.collect(), "feed", "reject_reason") == [("signup_requests", "name_taken")]


def test_a_week_writes_only_the_rows_it_adds(spark, live, tmp_path, monkeypatch):
    # Made-up posts of three weeks.
    posts = [(i, f"2024-01-{day}T00:00:00", 1, "ops", f"post {i}", "system") for i, day in ((1, "02"), (2, "09"), (3, "16"))]
    work = str(tmp_path / "grown")
    for feed in upkeep.REPLAYED_FEEDS:
        replace_feed(spark, live, feed, posts[:2] if feed == "message_posts" else [])
    assert upkeep.weekly_store_runs(spark, live, work).count() == 2
    before = read_table(spark, work, "messages").count()
    written = spark.read.parquet(f"{store.current_root(spark, work)}/messages.parquet")
    assert written.count() == 1 and before > 2
    # Rows in many folders are brought together again, and orphans made by other jobs between two weeks are removed.
    monkeypatch.setattr(upkeep, "MOST_FOLDERS", 1)
    out = store.version_root(work, "deleted")
    store.write_table(read_table(spark, work, "tasks").where("task_id <> 2"), out, "tasks")
    store.publish(spark, work, out, ["tasks"])
    left = read_table(spark, work, "messages").where("task_id IS NULL OR task_id <> 2").count()
    assert left < before
    source = store.open_store(spark, live, str(tmp_path / "source"))
    replace_feed(spark, source, "message_posts", posts)
    assert upkeep.weekly_store_runs(spark, source, work).count() == 3
    assert len(stored_paths(spark, work, "messages")) == 1
    assert read_table(spark, work, "messages").count() == left + 1


def test_text_comes_back_exactly(spark, live, tmp_path):
    odd = 'line\nbreak\r "quoted", comma \t\\ 漢字 🎉   '
    rows = [(10, "", odd, " ", None, None, ts("2024-01-01T00:00:00.000001")), (10, "", odd, " ", None, None, ts("2024-01-01T00:00:00.000001")),
            (None, None, None, None, None, None, None), (11, "late", "", "", dt.date(2024, 2, 29), "", ts("1999-12-31T23:59:59"))]
    out = store.version_root(live, "odd")
    store.write_table(spark.createDataFrame(rows, schemas.TASKS), out, "tasks")
    store.publish(spark, live, out, ["tasks"])
    folder = upkeep.write_text_store(read_tables(spark, live), str(tmp_path / "text"))
    loaded = str(tmp_path / "loaded")
    upkeep.import_text_store(spark, folder, loaded)
    for name, df in read_tables(spark, live).items():
        assert sorted(map(repr, read_table(spark, loaded, name).collect())) == sorted(map(repr, df.collect()))


def test_unreadable_lines_are_set_aside_with_their_text(spark):
    lines = ['{"task_id":"1","title":"a","created_at":"2024-01-01T00:00:00"}', '{"task_id":"2","created_at":"unknown"}',
             '{"task_id":"x","due_date":"2024-02-30"}', "no object", '{"task_id":"3","created_at":"2024-01-01"}', "{}"]
    rows, aside = upkeep.typed_rows(spark.createDataFrame([(v,) for v in lines], "value string"), "tasks")
    assert sorted(ids(rows.where("task_id IS NOT NULL"), "task_id")) == [1] and rows.count() == 2
    assert sorted(plain(aside.collect(), "line", "unreadable")) == sorted([
        (lines[1], ["created_at"]), (lines[2], ["task_id", "due_date"]), (lines[3], ["line"]), (lines[4], ["created_at"])])


def test_each_text_line_is_parsed_once(spark, tmp_path):
    (tmp_path / "tasks").write_text('{"task_id":"1"}\n')
    for part in upkeep.typed_rows(spark.read.text(str(tmp_path / "tasks")), "tasks"):
        assert part._jdf.queryExecution().executedPlan().toString().count("from_json(") == 1


def test_an_import_sets_aside_only_what_it_cannot_read(spark, tmp_path):
    # Made up for the test: one broken time, one line that is no JSON, a repeated row, and two tables without any rows.
    texts = {"users": "", "tasks": '{"task_id":"1"}\n{"task_id":"1"}\n{"task_id":"2","created_at":"unknown"}\n{}\n',
             "task_assignments": "", "messages": "no object\n"}
    for name, text in texts.items():
        (tmp_path / "text" / name).mkdir(parents=True)
        (tmp_path / "text" / name / "part.json").write_text(text)
    loaded = str(tmp_path / "loaded")
    assert sorted(plain(upkeep.import_text_store(spark, str(tmp_path / "text"), loaded).collect(), "table_name", "task_id"), key=repr) == [
        ("tasks", 1), ("tasks", 1), ("tasks", None)]
    aside = spark.read.parquet(table_path(current_root(spark, loaded), "unreadable"))
    assert sorted(plain(aside.collect(), "table_name", "unreadable", "line")) == [
        ("messages", ["line"], "no object"), ("tasks", ["created_at"], '{"task_id":"2","created_at":"unknown"}')]


def test_time_in_status_by_hand(spark):
    # A hot task with many changes, one with changes at the same moment, one without any, and one created too late.
    tasks = [task(1), task(2), task(3, status="blocked"), (4, "t", "d", "ada", None, "pending", ts("2025-01-01T00:00:00"))]
    note = "System updated: Task status changed from {} to {}"
    steps = [(1, ts("2023-12-31T00:00:00"), "a", "b"), (1, ts("2024-01-01T00:01:00"), "b", "c"), (1, ts("2024-01-01T00:01:00"), "c", "d"),
             (1, ts("2024-01-01T00:01:30.500000"), "d", "b"), (2, ts("2024-01-03T00:00:00"), "early", "late"), (2, ts("2024-01-01T00:00:10"), "first", "x")]
    messages = spark.createDataFrame([(i, t, "System", note.format(a, b), at, "system") for i, (t, at, a, b) in enumerate(steps)], schemas.MESSAGES)
    got = audit.time_in_status(spark.createDataFrame(tasks, schemas.TASKS), messages, dt.datetime(2024, 1, 1, 0, 2)).collect()
    assert sorted(map(tuple, got)) == [(1, "b", 89.5), (1, "d", 30.5), (2, "first", 10.0), (2, "x", 110.0), (3, "blocked", 120.0)]
