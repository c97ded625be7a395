"""Per-value display and text rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tasksmith.functions import columns as X


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_digest(spark):
    assert one(spark, X.password_digest, "abc") == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert one(spark, X.password_digest, None) is None


@pytest.mark.parametrize("text, shown", [
    ("2024-01-01T00:05:00", "Jan 01 at 12:05 AM"),
    ("2024-01-01T12:00:00.250000", "Jan 01 at 12:00 PM"),
    ("2024-03-09T23:59:59.9+02:00", "Mar 09 at 11:59 PM"),
    ("2024-1-5T9:3:0", "Jan 05 at 09:03 AM"),
    ("2024-01-01 09:00:00", "2024-01-01 09:00:00"),
    ("2024-01-01T09:00:00Z", "2024-01-01T09:00:00Z"),
    ("2024-02-30T09:00:00", "2024-02-30T09:00:00"),
    ("2024-01-01T09:00:60", "2024-01-01T09:00:60"),
    ("junk", "junk"),
    ("2024-01-01T09:00:00\n", "2024-01-01T09:00:00\n"),
    ("99999999999-1-5T9:3:0", "99999999999-1-5T9:3:0"),
    ("2024-01-01T24:00:00", "2024-01-01T24:00:00"),
    (None, None),
])
def test_display_timestamp_text(spark, text, shown):
    assert one(spark, X.display_timestamp_text, text) == shown


def test_labels_categories_initials(spark):
    assert one(spark, X.status_label, "in_progress") == "In Progress"
    assert one(spark, X.status_label, "followup_needed") == "Followup Needed"
    assert one(spark, X.status_category, "completed") == "completed"
    assert one(spark, X.status_category, "blocked") == "pending"
    assert one(spark, X.user_initial, "bo") == "B"
    assert one(spark, X.user_initial, "ßa") == "SS"
    assert one(spark, X.user_initial, "") == ""


def test_lists(spark):
    assert one(spark, X.dedupe_keep_order, ["cy", "bo", "cy"], "array<string>") == ["cy", "bo"]
    assert one(spark, X.split_names, "bo,cy,bo") == ["bo", "cy"]
    assert one(spark, X.join_names, ["bo", "cy"], "array<string>") == "bo, cy"


def test_iso_text_drops_zero_fraction(spark):
    assert one(spark, X.iso_text, dt.datetime(2024, 1, 2, 9, 0, 0, 500000), "timestamp_ntz") == \
        "2024-01-02T09:00:00.500000"
    assert one(spark, X.iso_text, dt.datetime(2024, 1, 3, 9, 0, 0), "timestamp_ntz") == "2024-01-03T09:00:00"


@pytest.mark.parametrize("text, parsed", [
    ("System updated: Task status changed from pending to in_progress", ("pending", "in_progress")),
    ("System updated: Task status changed from on hold to done to x", ("on hold", "done to x")),
    ("System updated: Task status changed from  to x", (None, None)),
    ("System updated: Task status changed from a to ", (None, None)),
    ("System updated: Task self-assigned by bo", (None, None)),
])
def test_audit_transition(spark, text, parsed):
    df = spark.createDataFrame([(text,)], "m string")
    old, new = X.audit_transition("m")
    assert tuple(df.select(old, new).first()) == parsed


def test_display_ignores_session_zone(spark):
    # 02:30 on this day does not exist in Los Angeles (clocks jump to 03:00).
    gap = dt.datetime(2026, 3, 8, 2, 30, 0, 250000)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(gap, dt.date(2026, 3, 8))], "t timestamp_ntz, d date")
        row = df.select(X.display_time("t").alias("a"), X.iso_text("t").alias("b"),
                        X.iso_date_text("d").alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("Mar 08 at 02:30 AM", "2026-03-08T02:30:00.250000", "2026-03-08")
