"""Spark jobs for work-tracking data: boards, counters, audit trails and validated writes.

Modules:

- ``schemas``: declared table and request-feed schemas, keys and domains.
- ``sources``: reading tables and feeds; writing job outputs, snapshots, restores.
- ``functions``: column expressions for the app's per-value rules.
- ``operators``: DataFrame-in, DataFrame-out jobs (boards, stats, quality, diff, writes).
- ``plans``: one entry point per job taking (spark, root).
- ``streaming``: the write and statistics jobs as restartable Structured Streaming queries.
"""
