"""Keyed diff and merge round trips, and bulk edits."""

from __future__ import annotations

import datetime as dt

import pytest
from edge_rows import EDGE_TASKS

from tasksmith import schemas
from tasksmith.operators import diff


def test_diff_of_equal_tables_is_empty(edge):
    assert diff.table_diff(edge.tasks, edge.tasks, ["task_id"]).count() == 0


def test_edits_round_trip(spark, edge):
    edited_rows = [r for r in EDGE_TASKS if r[0] != 4]
    edited_rows = [(r[0], "Shipped" if r[0] == 2 else r[1], *r[2:]) for r in edited_rows]
    edited_rows.append((None, "New", "text", "ada", dt.date(2024, 3, 1), "pending", dt.datetime(2024, 2, 1)))
    edited = spark.createDataFrame(edited_rows, schemas.TASKS)
    changes = {(r["change_type"], r["task_id"]) for r in diff.table_diff(edge.tasks, edited, ["task_id"]).collect()}
    assert changes == {("deleted", 4), ("updated", 2), ("inserted", None)}
    merged = diff.apply_changes(edge.tasks, edited, ["task_id"], "tasks", id_column="task_id")
    assert (merged.deleted, merged.updated, merged.inserted) == (1, 1, 1)
    rows = {r["task_id"]: r for r in merged.table.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6]
    assert rows[2]["title"] == "Shipped" and rows[6]["title"] == "New"
    assert diff.table_diff(merged.table.where("task_id <> 6"), edited.where("task_id IS NOT NULL"),
                           ["task_id"]).count() == 0


def test_composite_key_keeps_siblings(edge):
    edited = edge.task_assignments.where("NOT (task_id = 1 AND assigned_to = 'cy')")
    changes = diff.table_diff(edge.task_assignments, edited, ["task_id", "assigned_to"]).collect()
    assert [(r["change_type"], r["task_id"], r["assigned_to"]) for r in changes] == [("deleted", 1, "cy")]


def test_update_to_null_is_stored_and_required_null_refused(spark, edge):
    msgs = edge.messages.withColumn("message_type", edge.messages["message_type"])
    from pyspark.sql import functions as F
    edited = msgs.withColumn("message_type", F.when(F.col("message_id") == 1, F.lit(None)).otherwise(F.col("message_type")))
    merged = diff.apply_changes(msgs, edited, ["message_id"], "messages")
    assert merged.updated == 1
    assert merged.table.where("message_id = 1").first()["message_type"] is None
    bad = edge.tasks.withColumn("title", F.when(F.col("task_id") == 1, F.lit(None)).otherwise(F.col("title")))
    with pytest.raises(diff.ChangeRefused):
        diff.apply_changes(edge.tasks, bad, ["task_id"], "tasks", id_column="task_id")


def test_repeated_edited_key_is_refused(edge):
    with pytest.raises(diff.ChangeRefused):
        diff.table_diff(edge.tasks, edge.tasks.unionByName(edge.tasks.limit(1)), ["task_id"])


def test_delete_where_keeps_null_predicate_rows(edge):
    res = diff.delete_where(edge.messages, "message_type <> 'user'")
    assert res.rows_affected == 2
    assert sorted(r["message_id"] for r in res.table.collect()) == [1, 2, 3, 6]


def test_update_where_sees_old_row(edge):
    res = diff.update_where(edge.tasks, "tasks", "status = 'blocked'",
                            {"status": "'followup_needed'", "title": "concat(title, ':', status)"})
    row = res.table.where("task_id = 5").first()
    assert (res.rows_affected, row["status"], row["title"]) == (1, "followup_needed", "Odd:blocked")
    with pytest.raises(diff.ChangeRefused):
        diff.update_where(edge.tasks, "tasks", "task_id = 1", {"title": "NULL"})


def test_insert_rows_numbers_new_rows_after_last_id(spark, edge):
    rows = [(None, "a", "d", "bo", dt.date(2024, 3, 1), "pending", dt.datetime(2024, 2, 1)),
            (None, "a", "d", "bo", dt.date(2024, 3, 1), "pending", dt.datetime(2024, 2, 1)),
            (None, "b", "d", "cy", dt.date(2024, 3, 2), "pending", dt.datetime(2024, 2, 2))]
    new = spark.createDataFrame(rows, schemas.TASKS)
    res = diff.insert_rows(edge.tasks, new, "tasks", "task_id", last_id=9)
    added = sorted((r["task_id"], r["title"]) for r in res.table.where("task_id > 5").collect())
    assert res.inserted == 3 and [i for i, _ in added] == [10, 11, 12]
    assert sorted(t for _, t in added) == ["a", "a", "b"]
    assert res.table.where("task_id <= 5").count() == 5
    bad = spark.createDataFrame([(None, None, "d", "bo", dt.date(2024, 3, 1), "pending", dt.datetime(2024, 2, 1))],
                                schemas.TASKS)
    with pytest.raises(diff.ChangeRefused):
        diff.insert_rows(edge.tasks, bad, "tasks", "task_id")
