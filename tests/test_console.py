"""The SQL console runs SELECT text only, with the stored tables as views."""

from __future__ import annotations

import datetime as dt

import pytest

from tasksmith import cli
from tasksmith.plans import console, writes


def test_select_runs_over_the_tables(spark, data_dir):
    result = console.sql_select(spark, str(data_dir / "sf0.001"), "select count(*) AS n from tasks")
    assert result.row_count == 1
    assert result.result.first()["n"] > 0


@pytest.mark.parametrize("text", [" select 1", "WITH x AS (SELECT 1) SELECT * FROM x", "delete from tasks", ""])
def test_other_text_is_refused(spark, data_dir, text):
    with pytest.raises(ValueError):
        console.sql_select(spark, str(data_dir / "sf0.001"), text)


def test_spark_sql_dialect(spark, data_dir):
    row = console.sql_select(spark, str(data_dir / "sf0.001"),
                             "SELECT 7 / 2 AS a, 7 div 2 AS b, try_divide(1, 0) AS c, 'A' ILIKE 'a' AS d").result.first()
    assert (row["a"], row["b"], row["c"], row["d"]) == (3.5, 3, None, True)


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    assert {"boss_task_board", "create_tasks", "stream_signups", "sql_select"} <= set(cli.jobs())
    out = tmp_path / "board"
    assert cli.main(["boss_task_board", str(data_dir / "sf0.001"), str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(str(data_dir / "sf0.001" / "tasks.parquet")).count()


def test_command_line_takes_a_typed_query(spark, data_dir, tmp_path, capsys):
    out = tmp_path / "names"
    assert cli.main(["sql_select", str(data_dir / "sf0.001"), str(out), "--set", "query=SELECT 7 AS n UNION ALL SELECT 8"]) == 0
    assert sorted(r["n"] for r in spark.read.parquet(str(out)).collect()) == [7, 8]
    assert "2 rows" in capsys.readouterr().out


def test_command_line_deletes_from_a_named_table(spark, data_dir, tmp_path):
    root, out = data_dir / "sf0.001", tmp_path / "kept"
    cli.main(["delete_where", str(root), str(out), "--set", "table=task_assignments", "--set", "predicate=task_id = 1"])
    before = spark.read.parquet(str(root / "task_assignments.parquet"))
    assert spark.read.parquet(str(out)).count() == before.where("task_id <> 1").count() < before.count()


def test_parameters_are_read_by_type():
    at = cli.parameters(writes.snapshot_tables, ["at=2026-01-02T03:04:05", "snapshots=/backups"])
    assert at == {"at": dt.datetime(2026, 1, 2, 3, 4, 5), "snapshots": "/backups"}
    assert cli.parameters(writes.apply_changes, ["last_task_id=12"]) == {"last_task_id": 12}
    for job, given in ((writes.seed_users, []), (writes.apply_changes, ["last=1"])):
        with pytest.raises(ValueError):
            cli.parameters(job, given)
