"""Plan shape: no Python evaluation, no nested-loop or cartesian joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tasksmith.plans import reports

REPORTS = ["boss_task_board", "member_task_board", "task_thread", "thread_pages", "task_cards",
           "member_profile", "user_task_stats", "creator_task_stats", "unassigned_tasks",
           "task_participants", "daily_message_volume", "approx_daily_active_senders",
           "thread_length_quantiles", "thread_summary", "first_response_times", "duplicate_messages",
           "status_history", "status_transition_counts", "task_status_as_of", "constraint_violations",
           "domain_violations", "orphan_rows", "username_case_collisions", "table_row_counts",
           "table_profile", "table_diff", "authorize_requests", "password_digests", "verify_logins",
           "failed_login_counts", "validate_signups", "validate_task_requests", "rejection_summary",
           "display_timestamps", "team_members", "assigned_tasks", "tasks_with_assignments",
           "tasks_with_messages", "visible_assignments", "assignees_per_task", "message_counts",
           "username_exists", "overdue_tasks"]

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_slow_operators(spark, data_dir, name):
    text = plan_text(getattr(reports, name)(spark, str(data_dir / "sf0.001")))
    assert not [op for op in FORBIDDEN if op in text]


def test_scans_are_pruned_and_filtered(spark, data_dir):
    text = plan_text(reports.thread_summary(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(task_id)]" in text
    assert "message_type" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_hot_tasks_can_be_split_where_requests_meet_tasks(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_text(reports.authorize_requests(spark, str(data_dir / "sf0.001"))).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    nodes = [re.sub(r"[\s:+|-]+", " ", line).split("(")[0].strip() for line in tree.splitlines()]
    joins = [i for i, node in enumerate(nodes) if node == "SortMergeJoin LeftOuter"]
    # Pairs, tasks and accounts, from the top down: each gets the requests from a shuffle of its own.
    assert len(joins) == 3
    assert all(nodes[i + 1:i + 3] == ["Sort", "Exchange"] for i in joins)
