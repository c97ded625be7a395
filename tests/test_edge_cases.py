"""Boards, counters, access rules and writes on the hand-written edge tables."""

from __future__ import annotations

import datetime as dt

from edge_rows import DIGEST_ABC, plain, requests

from tasksmith.operators import access, accounts, audit, boards, quality, workflow
from tasksmith.plans import writes
from tasksmith.sources import store


def test_boss_board_order_counts_and_empty_assignees(edge):
    rows = boards.boss_task_board(edge).collect()
    assert plain(rows, "task_id", "assigned_to", "message_count", "thread_length") == [
        (5, ["cy"], 0, 0), (4, [], 0, 0), (3, ["bo"], 1, 1), (2, ["cy", "e,f"], 2, 1), (1, ["bo", "cy"], 6, 3)]


def test_member_board_depends_on_viewer(edge):
    rows = boards.member_task_board(edge, "bo").collect()
    assert plain(rows, "task_id", "assigned_to", "message_count", "thread_length") == [
        (3, ["bo"], 1, 1), (2, ["cy", "e,f"], 2, 1), (1, ["bo"], 3, 3)]


def test_member_board_for_all_viewers_matches_single_viewer(edge):
    every = boards.member_task_board(edge).where("viewer = 'bo'").drop("viewer").collect()
    single = boards.member_task_board(edge, "bo").drop("viewer").collect()
    assert every == single


def test_thread_order_and_kinds(edge):
    rows = boards.task_thread(edge.messages).where("task_id = 1").orderBy("seq").collect()
    assert [r["message_id"] for r in rows] == [2, 1, 3]
    cards = {(r["viewer"], r["task_id"]): r for r in boards.task_cards(edge).collect()}
    thread = cards[("bo", 1)]["thread"]
    assert [(m["message_id"], m["kind"], m["shown_sender"]) for m in thread] == [
        (2, "sender", "bo"), (1, "receiver", "ada"), (3, "system", None)]
    assert thread[0]["shown_at"] == "Jan 01 at 12:05 AM"
    assert cards[("bo", 1)]["status_label"] == "Pending"


def test_unknown_status_category_and_label(edge):
    cards = {(r["viewer"], r["task_id"]): r for r in boards.task_cards(edge).collect()}
    assert cards[("cy", 5)]["status_category"] == "pending"
    assert cards[("cy", 5)]["status_label"] == "Blocked"


def test_task_request_validation(spark, edge):
    reqs = requests(spark, "task_requests", [
        (1, "2024-01-10T10:00:00", "bo", " ", "d", ["cy"], dt.date(2024, 1, 20)),
        (2, "2024-01-10T10:00:00", "bo", "", "d", ["cy"], dt.date(2024, 1, 20)),
        (3, "2024-01-10T10:00:00", "bo", "t", "d", ["ada"], dt.date(2024, 1, 20)),
        (4, "2024-01-10T10:00:00", "bo", "t", "d", ["cy"], dt.date(2024, 1, 9)),
        (5, "2024-01-10T10:00:00", "ops", "t", "d", ["cy"], dt.date(2024, 1, 20)),
        (6, "2024-01-10T10:00:00", "bo", "t", "d", ["cy", None], dt.date(2024, 1, 20)),
    ])
    got = dict(plain(workflow.validate_task_requests(edge, reqs).collect(), "request_id", "reject_reason"))
    assert got == {1: None, 2: "missing_field", 3: "assignee_not_member", 4: "due_date_invalid",
                   5: "not_allowed", 6: "assignee_not_member"}


def test_signup_validation_order_and_competition(spark, edge):
    # Names and passwords are made up for the test.
    reqs = requests(spark, "signup_requests", [
        (1, "2024-01-10T10:00:00", "", "a", "b", None),
        (2, "2024-01-10T10:00:00", "bo", "x", "x", None),
        (3, "2024-01-10T10:00:00", "Bo", "x", "x", None),
        (5, "2024-01-10T10:00:00", "zed", "y", "y", "boss"),
        (4, "2024-01-10T10:00:00", "zed", "x", "x", None),
        (6, "2024-01-10T10:00:00", "zed", "x", "", None),
    ])
    got = dict(plain(accounts.validate_signups(edge.users, reqs).collect(), "request_id", "reject_reason"))
    assert got == {1: "password_mismatch", 2: "name_taken", 3: None, 4: None, 5: "name_taken",
                   6: "password_mismatch"}
    accepted, users, _ = accounts.register_users(edge.users, reqs)
    assert sorted(plain(accepted.collect(), "request_id", "username", "role")) == [
        (3, "Bo", "member"), (4, "zed", "member")]
    assert users.count() == len(edge.users.collect()) + 2


def test_change_status_permissions(spark, edge):
    checks = requests(spark, "access_checks", [
        (1, "2024-01-10T10:00:00", "ada", "change_status", 2),
        (2, "2024-01-10T10:00:00", "cy", "change_status", 2),
        (3, "2024-01-10T10:00:00", "bo", "change_status", 2),
        (4, "2024-01-10T10:00:00", "ops", "change_status", 2),
        (5, "2024-01-10T10:00:00", "bo", "view_task", 2),
        (6, "2024-01-10T10:00:00", "bo", "view_task", 4),
        (7, "2024-01-10T10:00:00", "ghost", "create_task", None),
        (8, "2024-01-10T10:00:00", "ops", "manage_tables", None),
        (9, "2024-01-10T10:00:00", "ada", "view_task", None),
    ])
    got = dict(plain(access.authorize_requests(edge, checks).collect(), "request_id", "allowed"))
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: True, 9: False}


def test_constraint_report_finds_only_orphans(edge):
    rows = plain(quality.constraint_violations(edge).collect(), "table_name", "check", "rows", "blocking")
    assert sorted(rows) == [("messages", "orphan", 1, False), ("task_assignments", "orphan", 1, False)]


def test_logins(spark, edge):
    # Made-up credentials: every stored account's password is "abc".
    attempts = requests(spark, "login_attempts", [
        (1, "2024-01-10T10:00:00", "bo", "abc"), (2, "2024-01-10T10:00:00", "bo", "x"),
        (3, "2024-01-10T10:00:00", "Bo", "abc"), (4, "2024-01-10T10:00:00", None, "abc")])
    got = {r["request_id"]: (r["authenticated"], r["role"]) for r in
           accounts.verify_logins(edge.users, attempts).collect()}
    assert got == {1: (True, "member"), 2: (False, None), 3: (False, None), 4: (False, None)}


def test_create_tasks_ids_and_assignments(spark, edge):
    reqs = requests(spark, "task_requests", [
        (7, "2024-01-10T10:00:00", "ada", "t", "d", ["cy", "bo", "cy"], dt.date(2024, 1, 20)),
        (3, "2024-01-10T09:00:00", "ada", "t0", "d", ["di"], dt.date(2024, 1, 20)),
    ])
    result = workflow.create_tasks(edge, reqs)
    got = sorted(plain(result.accepted.collect(), "request_id", "task_id", "assigned_to", "status"))
    assert got == [(3, 6, ["di"], "pending"), (7, 7, ["cy", "bo"], "pending")]
    pairs = result.tables.task_assignments.where("task_id = 7").collect()
    assert sorted(r["assigned_to"] for r in pairs) == ["bo", "cy"]


def test_ids_continue_after_deleted_rows(spark, edge):
    reqs = requests(spark, "task_requests", [
        (1, "2024-01-10T10:00:00", "ada", "t", "d", ["cy"], dt.date(2024, 1, 20))])
    shrunk = edge.with_table("tasks", edge.tasks.where("task_id <> 5"))
    result = workflow.create_tasks(shrunk, reqs, last_task_id=5)
    assert [r["task_id"] for r in result.accepted.collect()] == [6]


def test_self_assign_logs_a_system_message(spark, edge):
    reqs = requests(spark, "self_assign_requests", [(1, "2024-01-10T10:00:00", "ada", "t", "d", dt.date(2024, 1, 20))])
    result = workflow.self_assign_tasks(edge, reqs)
    row = result.accepted.collect()[0]
    assert (row["task_id"], row["message_id"], row["message"]) == (6, 7, "System updated: Task self-assigned by ada")
    assert result.tables.task_assignments.where("task_id = 6").collect()[0]["assigned_to"] == "ada"


def test_status_changes_chain_in_request_order(spark, edge):
    reqs = requests(spark, "status_changes", [
        (1, "2024-01-10T10:00:00", "bo", 1, "in_progress"),
        (2, "2024-01-10T10:01:00", "di", 1, "completed"),
        (3, "2024-01-10T10:02:00", "cy", 1, "in_progress"),
        (4, "2024-01-10T10:03:00", "ada", 1, "completed"),
        (5, "2024-01-10T10:04:00", "ada", 5, "blocked"),
    ])
    result = workflow.change_status_audited(edge, reqs)
    got = sorted(plain(result.accepted.collect(), "request_id", "message_id", "old_status", "new_status"))
    assert got == [(1, 7, "pending", "in_progress"), (4, 8, "in_progress", "completed")]
    reasons = dict(plain(result.refused.collect(), "request_id", "reject_reason"))
    assert reasons == {2: "not_assignee", 5: "invalid_status"}
    status = {r["task_id"]: r["status"] for r in result.tables.tasks.collect()}
    assert status[1] == "completed"


def test_unknown_status_can_move_to_valid(spark, edge):
    reqs = requests(spark, "status_changes", [(1, "2024-01-10T10:00:00", "ada", 5, "pending")])
    row = workflow.change_status_audited(edge, reqs).accepted.collect()[0]
    assert (row["old_status"], row["new_status"]) == ("blocked", "pending")


def test_post_messages(spark, edge):
    posts = requests(spark, "message_posts", [
        (1, "2024-01-10T10:00:00", 1, "bo", "hi", None),
        (2, "2024-01-10T10:00:00", 1, "bo", "", "user"),
        (3, "2024-01-10T10:00:00", 4, "bo", "mine", "user"),
        (4, "2024-01-10T10:00:00", 2, "ops", "x", "system"),
        (5, "2024-01-10T10:00:00", 1, "di", "x", "user"),
        (6, "2024-01-10T10:00:00", 1, "bo", "x", "note"),
    ])
    result = workflow.post_messages(edge, posts)
    got = sorted(plain(result.accepted.collect(), "request_id", "message_id", "message", "message_type"))
    assert got == [(1, 7, "hi", "user"), (4, 8, "ops updated: x", "system")]
    reasons = dict(plain(result.refused.collect(), "request_id", "reject_reason"))
    assert reasons == {2: "empty_message", 3: "not_allowed", 5: "not_allowed", 6: "invalid_type"}


def test_status_history_from_audit_text(edge):
    rows = audit.status_history(edge.messages).collect()
    assert plain(rows, "message_id", "from_status", "to_status", "seq") == [(4, "pending", "in_progress", 1)]


def test_seed_users_is_idempotent(edge):
    seeds = [("root.boss", "pw", "boss"), ("ada", "other", "database")]
    once = accounts.seed_users(edge.users, seeds)
    twice = accounts.seed_users(once, seeds)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where("username = 'ada'").collect()[0]["password"] == DIGEST_ABC
    assert once.count() == len(edge.users.collect()) + 1


def test_unassigned_and_participants(edge):
    assert [r["task_id"] for r in boards.unassigned_tasks(edge).collect()] == [4]
    parts = {r["task_id"]: r for r in boards.task_participants(edge).collect()}
    assert parts[1]["participants"] == ["ada", "bo", "cy"]
    assert (parts[1]["assignees"], parts[1]["writers"]) == (2, 2)


def test_refused_merge_writes_no_table(edge, spark, tmp_path):
    for name, df in edge.items():
        store.write_table(df, str(tmp_path), name)
    store.write_table(edge.tasks.unionByName(edge.tasks), str(tmp_path), "task_edits")
    kept = writes.apply_changes(spark, str(tmp_path))
    assert sorted(kept.collect()) == sorted(edge.tasks.collect())
    assert all(str(tmp_path) in path for path in kept.inputFiles())
