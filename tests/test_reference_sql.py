"""Each job against its reference SQL (DuckDB) on the tables with odd rows.

The odd tables carry nulls, repeated rows, repeated keys, orphans and
out-of-domain values; the SQL states each result with plain joins.
"""

from __future__ import annotations

import pytest
from edge_rows import duckdb_rows

from tasksmith.operators import  joins
from tasksmith.plans import reports


def test_approximate_senders_within_bound(spark, data_dir):
    root = data_dir / "sf0.01"
    exact = dict(duckdb_rows(root, "SELECT CAST(timestamp AS DATE), count(DISTINCT sender) FROM messages GROUP BY 1"))
    for day, est in reports.approx_daily_active_senders(spark, str(root)).collect():
        if exact[day] < 100:
            assert est == exact[day]
        else:
            assert abs(est - exact[day]) <= 0.05 * exact[day]


def test_quantiles_within_rank_bound(spark, data_dir):
    root = data_dir / "sf0.01"
    lengths = sorted(n for (n,) in duckdb_rows(
        root, "SELECT count(*) FROM messages WHERE task_id IS NOT NULL GROUP BY task_id"))
    n = len(lengths)
    for q, value, threads in reports.thread_length_quantiles(spark, str(root)).collect():
        assert threads == n
        if q == 1.0:
            assert value == lengths[-1]
            continue
        target = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
