"""Read-only reports over a storage root: each takes (spark, root) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each reads the
whole stored tables (and request feeds) under ``root`` and leaves
the result to the caller. Reports that number rows or check for repeated keys
run Spark jobs when called; the others only build a plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasksmith.operators import access, accounts, audit, boards, joins, participation, quality, stats
from tasksmith.operators import workflow
from tasksmith.operators.diff import table_diff as _table_diff
from tasksmith.functions import columns as X
from tasksmith.sources.tables import read_requests, read_table, read_tables


def boss_task_board(spark: SparkSession, root: str) -> DataFrame:
    return boards.boss_task_board(read_tables(spark, root))


def member_task_board(spark: SparkSession, root: str) -> DataFrame:
    return boards.member_task_board(read_tables(spark, root))


def task_thread(spark: SparkSession, root: str) -> DataFrame:
    return boards.task_thread(read_table(spark, root, "messages"))


def thread_pages(spark: SparkSession, root: str, page_size: int = 50) -> DataFrame:
    return boards.thread_pages(read_table(spark, root, "messages"), page_size)


def task_cards(spark: SparkSession, root: str) -> DataFrame:
    return boards.task_cards(read_tables(spark, root))


def member_profile(spark: SparkSession, root: str) -> DataFrame:
    return boards.member_profile(read_tables(spark, root))


def user_task_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.user_task_stats(read_tables(spark, root))


def creator_task_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.creator_task_stats(read_table(spark, root, "tasks"))


def unassigned_tasks(spark: SparkSession, root: str) -> DataFrame:
    return boards.unassigned_tasks(read_tables(spark, root))


def task_participants(spark: SparkSession, root: str) -> DataFrame:
    return boards.task_participants(read_tables(spark, root))


def daily_message_volume(spark: SparkSession, root: str) -> DataFrame:
    return stats.daily_message_volume(read_table(spark, root, "messages"))


def approx_daily_active_senders(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_daily_active_senders(read_table(spark, root, "messages"))


def thread_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.thread_length_quantiles(read_table(spark, root, "messages"))


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.thread_summary(read_table(spark, root, "messages"))


def first_response_times(spark: SparkSession, root: str) -> DataFrame:
    return stats.first_response_times(read_tables(spark, root))


def duplicate_messages(spark: SparkSession, root: str, window_seconds: float = 5) -> DataFrame:
    return stats.duplicate_messages(read_table(spark, root, "messages"), window_seconds)


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.status_history(read_table(spark, root, "messages"))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.status_transition_counts(read_table(spark, root, "messages"))


def task_status_as_of(spark: SparkSession, root: str, at=audit.AS_OF_DEFAULT) -> DataFrame:
    return audit.task_status_as_of(read_table(spark, root, "tasks"), read_table(spark, root, "messages"), at)


def audit_trail_gaps(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_trail_gaps(read_table(spark, root, "tasks"), read_table(spark, root, "messages"))


def task_participants_by_user(spark: SparkSession, root: str) -> DataFrame:
    return participation.task_participants_by_user(read_tables(spark, root))


def reply_inbox(spark: SparkSession, root: str) -> DataFrame:
    return participation.reply_inbox(read_tables(spark, root))


def time_in_status(spark: SparkSession, root: str, at: dt.datetime = audit.TIME_IN_STATUS_UNTIL) -> DataFrame:
    return audit.time_in_status(read_table(spark, root, "tasks"), read_table(spark, root, "messages"), at)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(read_tables(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_violations(read_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(read_tables(spark, root))


def username_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.username_case_collisions(read_table(spark, root, "users"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(read_tables(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_profile(read_tables(spark, root))


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    return _table_diff(read_table(spark, root, "tasks"), read_table(spark, root, "task_edits"), ["task_id"])


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    return access.authorize_requests(read_tables(spark, root), read_requests(spark, root, "access_checks"))


def password_digests(spark: SparkSession, root: str) -> DataFrame:
    return accounts.password_digests(read_requests(spark, root, "signup_requests"))


def verify_logins(spark: SparkSession, root: str) -> DataFrame:
    return accounts.verify_logins(read_table(spark, root, "users"), read_requests(spark, root, "login_attempts"))


def failed_login_counts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.failed_login_counts(read_table(spark, root, "users"),
                                        read_requests(spark, root, "login_attempts"))


def validate_signups(spark: SparkSession, root: str) -> DataFrame:
    return accounts.validate_signups(read_table(spark, root, "users"),
                                     read_requests(spark, root, "signup_requests")) \
        .select("request_id", "username", "reject_reason")


def validate_task_requests(spark: SparkSession, root: str) -> DataFrame:
    return workflow.validate_task_requests(read_tables(spark, root), read_requests(spark, root, "task_requests")) \
        .select("request_id", "actor", "reject_reason")


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    feeds = {name: read_requests(spark, root, name) for name in
             ["signup_requests", "task_requests", "self_assign_requests", "status_changes", "message_posts"]}
    return workflow.rejection_summary(read_tables(spark, root), feeds)


def display_timestamps(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "messages").select("message_id", X.iso_text("timestamp").alias("timestamp_text"))
    # Parsed in its own step, so rendering reads the parsed value instead of re-parsing.
    parsed = m.withColumn("_parsed", X.parse_loose_iso("timestamp_text"))
    shown = F.coalesce(X.display_time("_parsed"), F.col("timestamp_text"))
    return parsed.select("message_id", "timestamp_text", shown.alias("shown"))


def iso_text(tasks: DataFrame) -> DataFrame:
    return tasks.select("task_id", "title", "description", "assigned_by",
                        X.iso_date_text("due_date").alias("due_date_text"), "status",
                        X.iso_text("created_at").alias("created_at_text"))



def team_members(spark: SparkSession, root: str) -> DataFrame:
    return joins.team_members(read_table(spark, root, "users"))


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return joins.user_directory(read_table(spark, root, "users"))


def assigned_tasks(spark: SparkSession, root: str) -> DataFrame:
    return joins.assigned_tasks(read_tables(spark, root))


def tasks_with_assignments(spark: SparkSession, root: str) -> DataFrame:
    return joins.tasks_with_assignments(read_tables(spark, root))


def tasks_with_messages(spark: SparkSession, root: str) -> DataFrame:
    return joins.tasks_with_messages(read_tables(spark, root))


def visible_assignments(spark: SparkSession, root: str) -> DataFrame:
    return joins.visible_assignments(read_tables(spark, root))


def assignees_per_task(spark: SparkSession, root: str) -> DataFrame:
    return joins.assignees_per_task(read_table(spark, root, "task_assignments"))


def message_counts(spark: SparkSession, root: str) -> DataFrame:
    return joins.message_counts(read_tables(spark, root))


def username_exists(spark: SparkSession, root: str) -> DataFrame:
    """Which names asked for in sign-ups are already taken."""
    return joins.username_exists(read_table(spark, root, "users"), read_requests(spark, root, "signup_requests"))


_ISO_SQL = ("strftime({c}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN strftime({c}, '%f') = '000000' THEN '' "
            "ELSE '.' || strftime({c}, '%f') END")

DISPLAY_TIMESTAMPS_SQL = f"""
WITH x AS (SELECT message_id, {_ISO_SQL.format(c='timestamp')} AS timestamp_text FROM messages),
y AS (SELECT message_id, timestamp_text, split_part(timestamp_text, '.', 1) AS head FROM x)
SELECT message_id, timestamp_text,
       CASE WHEN regexp_full_match(head, '[0-9]+-[0-9]+-[0-9]+T[0-9]+:[0-9]+:[0-9]+')
             AND try_strptime(head, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
            THEN strftime(try_strptime(head, '%Y-%m-%dT%H:%M:%S'), '%b %d at %I:%M %p')
            ELSE timestamp_text END AS shown
FROM y
"""

ISO_TEXT_EXPORT_SQL = f"""
SELECT task_id, title, description, assigned_by, strftime(due_date, '%Y-%m-%d') AS due_date_text, status,
       {_ISO_SQL.format(c='created_at')} AS created_at_text
FROM tasks
"""


def overdue_tasks(spark: SparkSession, root: str, as_of: str = boards.OVERDUE_AS_OF) -> DataFrame:
    return boards.overdue_tasks(read_tables(spark, root), as_of)
