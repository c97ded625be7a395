"""Declared schemas, keys and value domains of the work-tracking tables.

Parquet keeps no keys or NOT NULL rules, so they are declared here beside each
schema and checked by :mod:`tasksmith.operators.quality` before any write.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

USERS = T.StructType([
    T.StructField("username", S),
    T.StructField("password", S),
    T.StructField("role", S),
])

TASKS = T.StructType([
    T.StructField("task_id", L),
    T.StructField("title", S),
    T.StructField("description", S),
    T.StructField("assigned_by", S),
    T.StructField("due_date", T.DateType()),
    T.StructField("status", S),
    T.StructField("created_at", T.TimestampNTZType()),
])

TASK_ASSIGNMENTS = T.StructType([
    T.StructField("task_id", L),
    T.StructField("assigned_to", S),
])

MESSAGES = T.StructType([
    T.StructField("message_id", L),
    T.StructField("task_id", L),
    T.StructField("sender", S),
    T.StructField("message", S),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("message_type", S),
])

STORED = {
    "users": USERS,
    "tasks": TASKS,
    "task_assignments": TASK_ASSIGNMENTS,
    "messages": MESSAGES,
}
STORED_ORDER = ["users", "tasks", "task_assignments", "messages"]

# Key columns per stored table, in schema order.
KEYS = {
    "users": ["username"],
    "tasks": ["task_id"],
    "task_assignments": ["task_id", "assigned_to"],
    "messages": ["message_id"],
}

# Columns that must never be null (the DDL's NOT NULL and key columns).
REQUIRED = {
    "users": ["username", "password", "role"],
    "tasks": ["task_id", "title", "description", "assigned_by", "due_date", "status", "created_at"],
    "task_assignments": ["task_id", "assigned_to"],
    "messages": ["message_id", "sender", "message", "timestamp"],
}

# Columns a catalog view reports as nullable.
NULLABLE = {"messages": ["task_id", "message_type"]}

# Value domains (conventions only; nothing in storage enforces them).
ROLES = ["boss", "member", "database"]
STATUSES = ["pending", "in_progress", "completed", "followup_needed"]
MESSAGE_TYPES = ["user", "system"]

# Sender name that marks generated audit messages.
SYSTEM_SENDER = "System"

_REQUEST_HEAD = [
    T.StructField("request_id", L),
    T.StructField("requested_at", T.TimestampNTZType()),
]


def _feed(*fields: T.StructField) -> T.StructType:
    return T.StructType(_REQUEST_HEAD + list(fields))


FEEDS = {
    "signup_requests": _feed(
        T.StructField("username", S), T.StructField("password", S),
        T.StructField("confirm_password", S), T.StructField("role", S)),
    "login_attempts": _feed(T.StructField("username", S), T.StructField("password", S)),
    "task_requests": _feed(
        T.StructField("actor", S), T.StructField("title", S), T.StructField("description", S),
        T.StructField("assigned_to", T.ArrayType(S)), T.StructField("due_date", T.DateType())),
    "self_assign_requests": _feed(
        T.StructField("actor", S), T.StructField("title", S), T.StructField("description", S),
        T.StructField("due_date", T.DateType())),
    "status_changes": _feed(
        T.StructField("actor", S), T.StructField("task_id", L), T.StructField("new_status", S)),
    "message_posts": _feed(
        T.StructField("task_id", L), T.StructField("sender", S), T.StructField("message", S),
        T.StructField("message_type", S)),
    "access_checks": _feed(
        T.StructField("actor", S), T.StructField("action", S), T.StructField("task_id", L)),
}
FEED_ORDER = list(FEEDS)

TASK_EDITS = TASKS

ALL_SCHEMAS = {**STORED, **FEEDS, "task_edits": TASK_EDITS}
