"""Properties: merging a diff reproduces the edit; a batch equals its requests one by one."""

from __future__ import annotations

import datetime as dt

from edge_rows import EDGE_TASKS, requests
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tasksmith import schemas
from tasksmith.operators import diff, workflow

TITLES = st.sampled_from(["Plan", "Plan ", "", "Ship", None])
STATUS = st.sampled_from(["pending", "in_progress", "completed", "followup_needed", "blocked", "x"])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.booleans(), TITLES, STATUS), min_size=5, max_size=5),
       st.lists(st.tuples(TITLES, STATUS), max_size=3))
def test_merge_of_diff_reproduces_edit(spark, edits, added):
    original = spark.createDataFrame(EDGE_TASKS, schemas.TASKS)
    rows = []
    for base, (keep, title, status) in zip(EDGE_TASKS, edits):
        if keep:
            rows.append((base[0], title if title is not None else base[1], base[2], base[3], base[4], status, base[6]))
    rows += [(None, t or "new", "d", "ada", dt.date(2024, 5, 1), s, dt.datetime(2024, 4, 1)) for t, s in added]
    edited = spark.createDataFrame(rows, schemas.TASKS)
    merged = diff.apply_changes(original, edited, ["task_id"], "tasks", id_column="task_id")
    kept = merged.table.where("task_id <= 5")
    assert diff.table_diff(kept, edited.where("task_id IS NOT NULL"), ["task_id"]).count() == 0
    new_ids = sorted(r["task_id"] for r in merged.table.where("task_id > 5").collect())
    assert new_ids == list(range(6, 6 + len(added)))
    assert (merged.deleted, merged.inserted) == (sum(not k for k, _, _ in edits), len(added))


ACTORS = st.sampled_from(["ada", "bo", "cy", "di", "ops", "ghost"])
TARGETS = st.sampled_from([1, 2, 3, 5, 7])
NEW_STATUS = st.sampled_from(["pending", "in_progress", "completed", "followup_needed", "done", None])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ACTORS, TARGETS, NEW_STATUS), min_size=1, max_size=8))
def test_status_batch_equals_one_by_one(spark, edge, changes):
    rows = [(i + 1, f"2024-01-10T10:{i:02d}:00", a, t, s) for i, (a, t, s) in enumerate(changes)]
    batch = workflow.change_status_audited(edge, requests(spark, "status_changes", rows))
    got = sorted((r["request_id"], r["message_id"], r["old_status"], r["new_status"])
                 for r in batch.accepted.collect())
    tables, singly = edge, []
    for row in rows:
        step = workflow.change_status_audited(tables, requests(spark, "status_changes", [row]))
        singly += [(r["request_id"], r["message_id"], r["old_status"], r["new_status"])
                   for r in step.accepted.collect()]
        tables = step.tables
    assert got == sorted(singly)
    final = {r["task_id"]: r["status"] for r in batch.tables.tasks.collect()}
    assert final == {r["task_id"]: r["status"] for r in tables.tasks.collect()}
