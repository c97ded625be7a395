"""Write jobs: fresh output folders, commit markers, snapshots and restores."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from tasksmith import schemas
from tasksmith.plans import reports, writes
from tasksmith.sources import store
from tasksmith.sources.tables import read_table, read_tables


def _copy_stored(src, dst):
    dst.mkdir(parents=True, exist_ok=True)
    for name in schemas.STORED_ORDER:
        shutil.copy(src / f"{name}.parquet", dst / f"{name}.parquet")


def test_text_export_keeps_text_exactly(spark, data_dir):
    root = str(data_dir / "odd")
    want = reports.iso_text(read_table(spark, root, "tasks"))
    got = writes.iso_text_export(spark, root)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_init_tables_creates_missing_and_keeps_existing(spark, tmp_path, data_dir):
    root = tmp_path / "store"
    root.mkdir()
    shutil.copy(data_dir / "odd" / "users.parquet", root / "users.parquet")
    before = (root / "users.parquet").read_bytes()
    first = {r["table_name"]: (r["created"], r["row_count"]) for r in store.init_tables(spark, str(root)).collect()}
    assert first["users"][0] is False and first["users"][1] > 0
    assert first["tasks"] == (True, 0) and first["messages"] == (True, 0)
    assert read_table(spark, str(root), "tasks").schema == schemas.TASKS
    second = store.init_tables(spark, str(root)).collect()
    assert not any(r["created"] for r in second)
    assert (root / "users.parquet").read_bytes() == before


def test_snapshot_edit_restore_gives_back_the_tables(spark, tmp_path, data_dir):
    live = tmp_path / "live"
    _copy_stored(data_dir / "odd", live)
    at = dt.datetime(2026, 12, 31, 8, 30, 5)
    snaps = str(tmp_path / "snaps")
    rows = store.snapshot_tables(spark, str(live), snaps, at).collect()
    assert {r["snapshot_name"] for r in rows} == {"backup_20261231_083005"}
    with pytest.raises(FileExistsError):
        store.snapshot_tables(spark, str(live), snaps, at)
    counts = store.restore_snapshot(spark, snaps, "backup_20261231_083005", str(tmp_path / "store")).collect()
    restored = read_tables(spark, store.current_root(spark, str(tmp_path / "store")))
    original = read_tables(spark, str(live))
    for name in schemas.STORED_ORDER:
        assert restored.get(name).exceptAll(original.get(name)).count() == 0
        assert original.get(name).exceptAll(restored.get(name)).count() == 0
    assert {r["table_name"]: r["row_count"] for r in counts}["messages"] == original.messages.count()


def test_restore_refuses_incomplete_snapshot(spark, tmp_path, data_dir):
    live = tmp_path / "live"
    _copy_stored(data_dir / "odd", live)
    snaps = tmp_path / "snaps"
    store.snapshot_tables(spark, str(live), str(snaps), dt.datetime(2026, 1, 1))
    (snaps / "backup_20260101_000000" / "messages.parquet" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        store.restore_snapshot(spark, str(snaps), "backup_20260101_000000", str(tmp_path / "store"))


def test_ingest_counts_add_up(spark, data_dir):
    rows = writes.ingest_request_feeds(spark, str(data_dir / "odd")).collect()
    assert len(rows) == 7
    for r in rows:
        assert r["rows_read"] == r["rows_kept"] + r["repeats_dropped"] + r["quarantined"]
        assert r["repeats_dropped"] >= 0


def test_write_jobs_commit_fresh_folders(spark, data_dir):
    root = str(data_dir / "sf0.01")
    a = writes.create_tasks(spark, root)
    b = writes.create_tasks(spark, root)
    assert sorted(a.collect()) == sorted(b.collect())
    folder = a.inputFiles()[0].split("/accepted.parquet")[0].replace("file:", "")
    assert store.is_committed(spark, folder)
    info = store.read_commit_info(spark, folder)
    assert info["last_task_id"] == max(r["task_id"] for r in a.collect())


def test_jobs_run_on_an_empty_store(spark, tmp_path):
    from tasksmith.plans import reports as r
    root = str(tmp_path / "store")
    store.init_tables(spark, root).collect()
    for name in schemas.FEED_ORDER + ["task_edits"]:
        store.write_table(spark.createDataFrame([], schemas.ALL_SCHEMAS[name]), root, name)
    assert r.boss_task_board(spark, root).count() == 0
    assert r.task_thread(spark, root).count() == 0
    assert writes.create_tasks(spark, root).count() == 0
    quantiles = r.thread_length_quantiles(spark, root).collect()
    assert [(q["q"], q["thread_length"], q["threads"]) for q in quantiles] == [
        (0.5, None, 0), (0.9, None, 0), (0.99, None, 0), (1.0, None, 0)]
