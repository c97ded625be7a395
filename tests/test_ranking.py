"""Skew-safe numbering equals a plain window, however the keys are skewed."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tasksmith.operators.ranking import number_rows, running_max, sequence_within, with_next


def test_sequence_with_one_hot_key(spark):
    # A third of the rows share key 1, with many timestamp ties.
    rows = [(i, 1 if i % 3 == 0 else i % 17, i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k long, t long")
    got = sequence_within(df, ["k"], ["t", "id"], partitions=7)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(got.select("id", "seq").collect()) == sorted(want.select("id", "seq").collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4)), min_size=1, max_size=60),
       st.integers(1, 9))
def test_sequence_matches_window(spark, pairs, parts):
    rows = [(i, k, t) for i, (k, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id long, k long, t long")
    got = sequence_within(df, ["k"], ["t", "id"], partitions=parts)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(got.select("id", "seq").collect()) == sorted(want.select("id", "seq").collect())


def test_numbering_is_gap_free_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 1001,) for i in range(1001)], "request_id long")
    for parts in (1, 4, 13):
        got = number_rows(df, ["request_id"], 501, "n", partitions=parts).orderBy("request_id").collect()
        assert [r["n"] for r in got] == list(range(501, 1502))


def test_running_max_per_key(spark):
    rows = [(i, i % 3, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long, v long")
    got = {(r["k"], r["id"]): r["m"] for r in running_max(df, ["k"], "id", "v", "m", partitions=6).collect()}
    best = {}
    for i, k, v in rows:
        best[k] = max(best.get(k, v), v)
        assert got[(k, i)] == best[k]


def _double_posts_by_hand(rows, window_us):
    found = {}
    ordered = sorted(rows, key=lambda r: (r[4], r[0]))
    for i, m in enumerate(ordered):
        for e in ordered[:i]:
            same = (e[1], e[2], e[3]) == (m[1], m[2], m[3])
            if same and m[4] - e[4] <= window_us:
                found[m[0]] = (e[0], (m[4] - e[4]) / 1e6)
                break
    return found


def test_hot_key_is_split_across_partitions(spark):
    from tasksmith.operators import ranking

    # Key 1 holds a third of the rows; the other keys are small.
    rows = [(i, 1 if i % 3 == 0 else 2 + i % 500, i % 7) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, k long, t long")
    pinned = ranking._ranged(df, [F.col("k"), F.col("t"), F.col("id")], 6)
    pieces = pinned.where("k = 1").select(ranking._P).distinct().count()
    largest = pinned.groupBy(ranking._P).count().agg(F.max("count")).first()[0]
    assert pieces >= 2
    assert largest <= 2 * len(rows) / 6


def test_next_value_of_a_hot_key_across_partitions(spark):
    # Two thirds of the rows share key 0 and lie in several partitions.
    rows = [(i, i % 9 if i % 3 == 0 else 0, (i * 37) % 101) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, k long, t long")
    want = df.withColumn("n", F.lead("id").over(Window.partitionBy("k").orderBy("t", "id")))
    for parts in (1, 8):
        got = with_next(df, ["k"], ["t", "id"], "id", "n", partitions=parts)
        assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())
