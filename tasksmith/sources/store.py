"""Writing tables: start-up, job outputs, versions of a store, snapshots and restores.

A store is a folder of tables. Jobs may publish new versions of its tables;
readers of the store then see those (:func:`publish`).

Jobs never write over their input. Each run writes into a fresh folder and
marks it complete last (``_COMMITTED``), so a run stopped half-way leaves an
unmarked folder that readers ignore, and rerunning from the same input
applies nothing twice. File operations go through Hadoop's FileSystem API,
so the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasksmith import schemas
from tasksmith.operators.ranking import max_value
from tasksmith.sources.files import (COMMITTED, exists, file_system, has_text, is_committed, names_in, read_commit_info,
                                     read_text, write_text)
from tasksmith.sources.tables import POINTERS, current_root, read_table, stored_paths, table_path, version_info

SNAPSHOT_FORMAT = "backup_%Y%m%d_%H%M%S"
# Tables whose ids are issued by jobs, and the columns that hold them.
ISSUED = {"tasks": "task_id", "messages": "message_id"}
# What a new version takes over from the one before.
CARRIED = ["archive"]


def is_complete_table(spark: SparkSession, root: str, name: str) -> bool:
    """A table folder written by Spark's committer carries ``_SUCCESS``."""
    return exists(spark, f"{table_path(root, name)}/_SUCCESS")


def write_table(df: DataFrame, root: str, name: str) -> str:
    path = table_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(spark: SparkSession, root: str, info: dict | None = None) -> None:
    """Mark a job's output folder complete; the last step of every job."""
    write_text(spark, f"{root.rstrip('/')}/{COMMITTED}", json.dumps(info or {}, sort_keys=True))


def init_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create each stored table that is missing, empty, with its declared schema.

    Existing tables are not opened for writing. Returns (table_name,
    created, row_count).
    """
    rows = []
    for name in schemas.STORED_ORDER:
        created = not all(exists(spark, path) for path in stored_paths(spark, root, name))
        if created:
            write_table(spark.createDataFrame([], schemas.STORED[name]), root, name)
        rows.append((name, created, read_table(spark, root, name).count()))
    schema = "table_name string, created boolean, row_count bigint"
    return spark.createDataFrame(rows, schema)


def snapshot_name(at: dt.datetime) -> str:
    return at.strftime(SNAPSHOT_FORMAT)


def snapshot_tables(spark: SparkSession, root: str, snapshot_root: str, at: dt.datetime) -> DataFrame:
    """Copy all stored tables under ``snapshot_root/backup_yyyyMMdd_HHmmss``.

    Fails if that snapshot exists. Each copy is complete when its
    ``_SUCCESS`` marker is present. Returns (table_name, snapshot_name,
    row_count) with the rows copied.
    """
    name = snapshot_name(at)
    target = f"{snapshot_root.rstrip('/')}/{name}"
    if exists(spark, target):
        raise FileExistsError(f"snapshot {name} already exists")
    rows = []
    for table in schemas.STORED_ORDER:
        write_table(read_table(spark, root, table), target, table)
        rows.append((table, name, read_table(spark, target, table).count()))
    return spark.createDataFrame(rows, "table_name string, snapshot_name string, row_count bigint")


def set_current(spark: SparkSession, store_root: str, target: str) -> None:
    """Point a store at the version in ``target`` by adding a new pointer file; old ones stay.

    Pointer names rise with time, so the newest one is the current version. No
    file is ever replaced, so a reader never sees a half-written pointer.
    """
    path = f"{store_root.rstrip('/')}/{POINTERS}"
    last = [int(n.split("-")[0]) for n in names_in(spark, path)[-1:]]
    name = f"{max([int(time.time() * 1000), *(n + 1 for n in last)]):015d}-{uuid.uuid4().hex[:8]}"
    write_text(spark, f"{path}/{name}", target)


def version_root(store_root: str, label: str) -> str:
    """A new, unused folder of the store for the tables of its next version."""
    return f"{store_root.rstrip('/')}/_versions/{label}-{uuid.uuid4().hex[:12]}"


def last_ids(spark: SparkSession, root: str) -> dict[str, int]:
    """The highest ids issued so far, deleted rows included: ``tasks`` and ``messages``.

    A store that never published anything has issued those in its tables.
    """
    known = version_info(spark, root).get("last_ids")
    return known or {t: max_value(read_table(spark, root, t), c) for t, c in ISSUED.items()}


def publish(spark: SparkSession, root: str, target: str, changed: list[str], info: dict | None = None,
            issued: dict[str, int] | None = None, grown: list[str] | None = None) -> None:
    """Make the ``changed`` tables written to ``target`` the current ones of the store at ``root``.

    Of the ``grown`` ones ``target`` holds new rows only, which join those that
    the store has. The other tables stay where they are and are not copied. With the tables go
    the highest ids issued so far, which ``issued`` may raise above those still
    in the tables. One pointer file switches everything at once; a run stopped
    before that leaves the store as it was. One job may publish at a time.
    """
    before = version_info(spark, root)
    new = not before and not exists(spark, table_path(root, "tasks"))
    ids = dict.fromkeys(ISSUED, 0) if new else last_ids(spark, root)
    grown = grown or []
    for table in {*changed, *grown} & set(ISSUED):
        ids[table] = max(ids[table], max_value(read_table(spark, target, table), ISSUED[table]))
    ids = {t: max(n, (issued or {}).get(t, n)) for t, n in ids.items()}
    tables = before.get("tables", {t: table_path(root, t) for t in schemas.STORED_ORDER})
    tables = {**tables, **{t: table_path(target, t) for t in changed},
              **{t: [*stored_paths(spark, root, t), table_path(target, t)] for t in grown}}
    kept = {k: before[k] for k in CARRIED if k in before}
    commit(spark, target, {**kept, **(info or {}), "last_ids": ids, "tables": tables})
    set_current(spark, root, target)


def open_store(spark: SparkSession, source: str, root: str) -> str:
    """Start a store at ``root`` whose tables and feeds are those of ``source``, unless it has some already; returns ``root``."""
    if not names_in(spark, f"{root.rstrip('/')}/{POINTERS}"):
        target = version_root(root, "opened")
        tables = {name: stored_paths(spark, source, name) for name in schemas.ALL_SCHEMAS}
        commit(spark, target, {"tables": tables, "last_ids": last_ids(spark, source)})
        set_current(spark, root, target)
    return root


def history(spark: SparkSession, root: str) -> list[dict]:
    """What every published version of a store says about itself, oldest first."""
    path = f"{root.rstrip('/')}/{POINTERS}"
    return [read_commit_info(spark, read_text(spark, f"{path}/{name}").strip()) for name in names_in(spark, path)]


def restore_snapshot(spark: SparkSession, snapshot_root: str, name: str, store_root: str) -> DataFrame:
    """Make a complete snapshot the store's current tables.

    Every table of the snapshot must be complete, or nothing changes. The
    tables are copied into a fresh folder of the store and only then published,
    so every later job reads them. Ids issued since the snapshot are not issued
    again. Returns (table_name, row_count).
    """
    source = complete_snapshot(spark, snapshot_root, name)
    target = version_root(store_root, f"restore-{name}")
    for table in schemas.STORED_ORDER:
        write_table(read_table(spark, source, table), target, table)
    publish(spark, store_root, target, schemas.STORED_ORDER, {"restored_from": name})
    rows = [(t, read_table(spark, store_root, t).count()) for t in schemas.STORED_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def complete_snapshot(spark: SparkSession, snapshot_root: str, name: str) -> str:
    """The folder of a snapshot; raises ``FileNotFoundError`` unless all its tables were copied in full."""
    source = f"{snapshot_root.rstrip('/')}/{name}"
    missing = [t for t in schemas.STORED_ORDER if not is_complete_table(spark, source, t)]
    if missing:
        raise FileNotFoundError(f"snapshot {name} is incomplete: {missing}")
    return source


def list_snapshots(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """The snapshots under a folder, newest first: name, time, completeness and rows per table.

    A table whose copy is missing or broke off has no count, and its snapshot
    is not complete. Anything without a snapshot's name is left out.
    """
    rows = []
    for name in names_in(spark, snapshot_root):
        try:
            at = dt.datetime.strptime(name, SNAPSHOT_FORMAT)
        except ValueError:
            continue
        if snapshot_name(at) == name:
            source = f"{snapshot_root.rstrip('/')}/{name}"
            counts = [read_table(spark, source, t).count() if is_complete_table(spark, source, t) else None for t in schemas.STORED_ORDER]
            rows.append((name, at, None not in counts, *counts))
    columns = ", ".join(f"{t} bigint" for t in schemas.STORED_ORDER)
    listed = spark.createDataFrame(rows, f"snapshot_name string, taken_at timestamp_ntz, complete boolean, {columns}")
    return listed.orderBy(F.desc("taken_at"))


def stage_feeds(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Load the request feeds, drop re-deliveries, set aside rows without id or time.

    Writes ``{out_root}/{feed}.parquet`` (staged requests) and
    ``{out_root}/{feed}_quarantine.parquet`` per feed, then commits. Returns
    (feed, rows_read, rows_kept, repeats_dropped, quarantined).
    """
    rows = []
    for feed in schemas.FEED_ORDER:
        raw = read_table(spark, root, feed)
        bad = F.col("request_id").isNull() | F.col("requested_at").isNull()
        stats = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("q"),
                        F.count_distinct(F.when(~bad, F.col("request_id"))).alias("k")).first()
        write_table(raw.where(~bad).dropDuplicates(["request_id"]), out_root, feed)
        write_table(raw.where(bad), out_root, f"{feed}_quarantine")
        n, q, k = int(stats["n"]), int(stats["q"]), int(stats["k"])
        rows.append((feed, n, k, n - k - q, q))
    commit(spark, out_root, {"staged": schemas.FEED_ORDER})
    schema = T.StructType([T.StructField("feed", T.StringType())] +
                          [T.StructField(c, T.LongType()) for c in
                           ["rows_read", "rows_kept", "repeats_dropped", "quarantined"]])
    return spark.createDataFrame(rows, schema)
