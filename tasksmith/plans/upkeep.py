"""Jobs that keep a store going: weekly runs, grid saves, archiving, moving it as text, and a look at its backups.

Those that change tables publish a new version of the store at their end (see
:func:`tasksmith.sources.store.publish`), so a run stopped half-way changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tasksmith import schemas
from tasksmith.functions import columns as X
from tasksmith.operators import diff, quality, replay
from tasksmith.operators.ranking import max_value
from tasksmith.session import fresh_root
from tasksmith.sources import store
from tasksmith.sources.tables import Tables, read_requests, read_table, read_tables, stored_paths, table_path, version_info

REPLAYED_FEEDS = ["signup_requests", "task_requests", "self_assign_requests", "status_changes", "message_posts"]
# A table that lies in so many folders is written anew as one.
MOST_FOLDERS = 50
RUN_COLUMNS = ("week_start date, applied bigint, unchanged bigint, refused bigint, users bigint, tasks bigint, "
               "task_assignments bigint, messages bigint, last_task_id bigint, last_message_id bigint")


def _monday(time: str) -> Column:
    """The Monday of a zone-less time's week."""
    return F.date_sub(F.col(time).cast("date"), F.weekday(F.col(time).cast("date")))


def weekly_store_runs(spark: SparkSession, root: str, live: str | None = None) -> DataFrame:
    """Apply each week's requests to what the week before left, and report every run.

    ``live`` is the store that the runs work on; it starts with the tables of
    ``root``, and without one a new store is made. Weeks that it has had are not
    run again. One row per run: its requests by outcome (``unchanged`` are
    allowed changes to the status that the task has), the rows left in each
    table and the highest ids issued so far.
    """
    live = store.open_store(spark, root, live or fresh_root(spark, "store"))
    done = {info["run"]["week_start"] for info in store.history(spark, live) if "run" in info}
    staged = fresh_root(spark, "weekly_requests")
    weeks = set()
    for feed in REPLAYED_FEEDS:
        # Written by week, so that each run reads its own requests only.
        requests = read_requests(spark, root, feed).withColumn("week", _monday("requested_at").cast("string"))
        requests.write.partitionBy("week").parquet(table_path(staged, feed))
        weeks |= {r["week"] for r in _week_of(spark, staged, feed).select("week").distinct().collect()}
    for week in sorted(weeks - done):
        _run_week(spark, live, week, {f: _week_of(spark, staged, f).where(F.col("week") == week).drop("week") for f in REPLAYED_FEEDS})
    runs = [info["run"] for info in store.history(spark, live) if "run" in info]
    names = [c.split()[0] for c in RUN_COLUMNS.split(", ")]
    return spark.createDataFrame([(dt.date.fromisoformat(r["week_start"]), *[r[c] for c in names[1:]]) for r in runs], RUN_COLUMNS)


def _week_of(spark: SparkSession, staged: str, feed: str) -> DataFrame:
    return spark.read.schema(StructType([*schemas.FEEDS[feed], StructField("week", StringType())])).parquet(table_path(staged, feed))


def _run_week(spark: SparkSession, live: str, week: str, feeds: dict[str, DataFrame]) -> None:
    """Replay a week's requests, remove orphans and publish; refused requests are kept beside the tables with their reason."""
    ids, stored = store.last_ids(spark, live), read_tables(spark, live)
    result = replay.replay_request_log(stored, feeds, ids["tasks"], ids["messages"])
    out = store.version_root(live, f"week-{week}")
    store.write_table(result.log, out, "request_log")
    log = spark.read.parquet(table_path(out, "request_log"))
    store.write_table(log.where("outcome = 'refused'"), out, "refused")
    store.write_table(result.tables.tasks, out, "tasks")
    tasks = read_table(spark, out, "tasks")
    # Tasks are only added, so what the week before left has no orphans yet.
    clean = "run" in version_info(spark, live)
    grown = []
    for name, added in result.added.items():
        kept = stored.get(name)
        if name != "users":
            added = quality.without_orphans(added, tasks)
            kept = kept if clean else _without_stored_orphans(kept, tasks, out, name)
        if kept is stored.get(name) and len(stored_paths(spark, live, name)) < MOST_FOLDERS:
            grown.append(name)
        else:
            added = kept.unionByName(added)
        store.write_table(added, out, name)
    idle = (F.col("feed") == "status_changes") & F.col("message_id").isNull()
    accepted = F.col("outcome") == "applied"
    tally = log.agg(F.count_if(accepted & ~idle).alias("applied"), F.count_if(accepted & idle).alias("unchanged"),
                    F.count_if(~accepted).alias("refused")).first().asDict()
    created = log.where(accepted & F.col("feed").isin("task_requests", "self_assign_requests"))
    # Posts to tasks that do not exist are removed at once, but their ids have been issued.
    issued = {"tasks": max_value(created, "task_id", ids["tasks"]), "messages": max_value(log, "message_id", ids["messages"])}
    counts = {name: read_table(spark, out, name).count() for name in schemas.STORED_ORDER}
    counts |= {name: counts[name] + stored.get(name).count() for name in grown}
    run = {"week_start": week, **tally, **counts, "last_task_id": issued["tasks"], "last_message_id": issued["messages"]}
    store.publish(spark, live, out, [name for name in schemas.STORED_ORDER if name not in grown], {"run": run}, issued, grown)


def _without_stored_orphans(kept: DataFrame, tasks: DataFrame, out: str, name: str) -> DataFrame:
    """``kept`` itself if it has no orphans.

    The ids of missing tasks are written first. They are few as a rule, and then
    whole rows need not be shuffled to find the orphans among them.
    """
    missing = kept.select("task_id").where("task_id IS NOT NULL").distinct().join(tasks.select("task_id"), "task_id", "left_anti")
    missing = kept.sparkSession.read.parquet(store.write_table(missing, out, f"{name}_missing_tasks"))
    return kept if missing.isEmpty() else kept.join(missing, "task_id", "left_anti").select(*kept.columns)


def merge_concurrent_edits(spark: SparkSession, root: str, opened: DataFrame, edited: DataFrame) -> DataFrame:
    """Save a grid session into the live tasks of the store at ``root``; returns them as they are afterwards.

    ``opened`` is the table as the session found it, ``edited`` as it left it.
    A save that would leave a null or a repeated id is refused whole; the
    store's newest version tells how many rows were deleted, updated and inserted.
    """
    live = read_table(spark, root, "tasks")
    try:
        merged = diff.merge_edits(opened, edited, live, ["task_id"], "tasks", "task_id", store.last_ids(spark, root)["tasks"])
    except diff.ChangeRefused as refused:
        store.commit(spark, fresh_root(spark, "merge_concurrent_edits"), {"refused": str(refused)})
        return live
    out = store.version_root(root, "grid-save")
    store.write_table(merged.table, out, "tasks")
    store.publish(spark, root, out, ["tasks"], {"deleted": merged.deleted, "updated": merged.updated, "inserted": merged.inserted})
    return read_table(spark, root, "tasks")


ARCHIVED_TABLES = ["tasks", "task_assignments", "messages"]


def archive_tasks(spark: SparkSession, root: str, cutoff: str = "2026-07-01", live: str | None = None) -> DataFrame:
    """Move tasks completed and silent since before ``cutoff`` out of the live tables, with their assignments and threads.

    Works on the store ``live`` (``root`` itself if they are equal); without one
    a new store is made from the tables of ``root``. The archived rows and the
    remaining ones are written first and become visible together, so every row
    is in exactly one of the two at any time. Read what was archived with
    :func:`archived`. One row per task moved in this run.
    """
    live = store.open_store(spark, root, live or fresh_root(spark, "store"))
    t = read_tables(spark, live)
    out = store.version_root(live, "archive")
    start = F.lit(cutoff).cast("date").cast("timestamp_ntz")
    threads = t.messages.groupBy("task_id").agg(F.max("timestamp").alias("last"), F.count("*").alias("messages"))
    pairs = t.task_assignments.groupBy("task_id").agg(F.count("*").alias("assignments"))
    moved = (t.tasks.where("status = 'completed' AND task_id IS NOT NULL").select("task_id", "created_at").join(threads, "task_id", "left")
             .withColumn("last_activity", F.greatest("created_at", "last")).where(F.col("last_activity") < start)
             .join(pairs, "task_id", "left")
             .select("task_id", "last_activity", F.coalesce("assignments", F.lit(0)).alias("assignments"),
                     F.coalesce("messages", F.lit(0)).alias("messages")))
    store.write_table(moved, out, "moved")
    moved = spark.read.schema(moved.schema).parquet(table_path(out, "moved"))
    if moved.isEmpty():
        return moved
    ids = moved.select("task_id")
    old = f"{out}/archived"
    for name in ARCHIVED_TABLES:
        store.write_table(t.get(name).join(ids, "task_id", "left_semi").select(*schemas.STORED[name].fieldNames()), old, name)
        store.write_table(t.get(name).join(ids, "task_id", "left_anti").select(*schemas.STORED[name].fieldNames()), out, name)
    archive = version_info(spark, live).get("archive", [])
    store.publish(spark, live, out, ARCHIVED_TABLES, {"archive": [*archive, old]})
    return moved


def archived(spark: SparkSession, live: str, name: str) -> DataFrame:
    """All rows of a table that were moved to the archive of a store."""
    places = [table_path(folder, name) for folder in version_info(spark, live).get("archive", [])]
    return spark.read.schema(schemas.STORED[name]).parquet(*places) if places else spark.createDataFrame([], schemas.STORED[name])


def merge_stores(spark: SparkSession, first: str, second: str, merged: str | None = None) -> DataFrame:
    """Bring two teams' stores, whose ids collide, together into a new store at ``merged``.

    The first store keeps its ids. Those of the second are all raised by the
    same number, above any that the first has issued or that its rows still
    name, so assignments and threads stay with their task, also where that was
    deleted. A username in both is one account, the first store's. Null ids stay
    null, and rows that share an id go on sharing it. One row per row of the merged tables, with the store that it comes
    from and its ids there.
    """
    merged = merged or fresh_root(spark, "store")
    a, b = read_tables(spark, first), read_tables(spark, second)
    last = {"a": store.last_ids(spark, first), "b": store.last_ids(spark, second)}
    bounds = {}
    for side, t in (("a", a), ("b", b)):
        named = t.tasks.select("task_id").union(t.task_assignments.select("task_id")).union(t.messages.select("task_id"))
        for table, ids in (("tasks", named), ("messages", t.messages.select("message_id"))):
            low, high = ids.toDF("id").agg(F.min("id"), F.max("id")).first()
            bounds[side, table] = min(low or 1, 1), max(high or 0, last[side][table])
    raised = {table: bounds["a", table][1] + 1 - bounds["b", table][0] for table in store.ISSUED}
    parts = []
    out = store.version_root(merged, "merged")
    for name in schemas.STORED_ORDER:
        columns = schemas.STORED[name].fieldNames()
        theirs = b.get(name) if name != "users" else b.users.join(a.users.select("username"), "username", "left_anti")
        ids = {column: table for column, table in (("task_id", "tasks"), ("message_id", "messages")) if column in columns}
        origin = lambda df, label: df.select(F.lit(label).alias("store"), *(F.col(c).alias(f"old_{c}") for c in ids), *columns)
        rows = origin(a.get(name), "A").unionByName(
            origin(theirs, "B").withColumns({c: F.col(c) + F.lit(raised[table]) for c, table in ids.items()}))
        store.write_table(rows.select(*columns), out, name)
        parts.append(rows.withColumn("table_name", F.lit(name)))
    store.publish(spark, merged, out, schemas.STORED_ORDER, {"merged_from": [first, second]},
                  {table: bounds["b", table][1] + raised[table] for table in store.ISSUED})
    whole = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return whole.select("table_name", "store", "old_task_id", "old_message_id",
                        *dict.fromkeys(c for name in schemas.STORED_ORDER for c in schemas.STORED[name].fieldNames()))


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The backups kept under ``root``, newest first."""
    return store.list_snapshots(spark, root)


def snapshot_changes(spark: SparkSession, root: str, snapshots: str, name: str) -> DataFrame:
    """Every key of the stored tables that restoring a backup would remove, bring back or revert.

    A missing or incomplete backup raises ``FileNotFoundError``. Nothing is written.
    """
    earlier, now = read_tables(spark, store.complete_snapshot(spark, snapshots, name)), read_tables(spark, root)
    keys = {"username": "string", "task_id": "bigint", "assigned_to": "string", "message_id": "bigint"}
    parts = []
    for table in schemas.STORED_ORDER:
        changes = diff.key_changes(now.get(table), earlier.get(table), schemas.KEYS[table])
        parts.append(changes.select(F.lit(table).alias("table_name"), "change", *[
            F.col(k) if k in schemas.KEYS[table] else F.lit(None).cast(kind).alias(k) for k, kind in keys.items()]))
    return reduce(DataFrame.unionByName, parts)


def text_rows(df: DataFrame) -> DataFrame:
    """Every column as text: times and dates in ISO form, null staying null."""
    write = {"timestamp_ntz": X.iso_text, "date": X.iso_date_text}
    return df.select(*[write.get(kind, lambda c: F.col(c).cast("string"))(name).alias(name) for name, kind in df.dtypes])


def write_text_store(tables: Tables, out: str) -> str:
    """Write the stored tables as JSON Lines, one folder each; returns ``out``.

    JSON keeps line breaks, quotes, commas and outer spaces. A null value has no
    entry in its line, so it differs from empty text.
    """
    for name, df in tables.items():
        text_rows(df).write.mode("errorifexists").json(f"{out}/{name}")
    return out


def export_text_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored tables as text to a fresh folder; returns (``table_name``, ``folder``)."""
    out = write_text_store(read_tables(spark, root), fresh_root(spark, "text_store"))
    return spark.createDataFrame([(name, f"{out}/{name}") for name in schemas.STORED_ORDER], "table_name string, folder string")


ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{6})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def typed_rows(lines: DataFrame, name: str, found: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed rows, unreadable lines) from the lines (``value``) of a table exported as text.

    A line is unreadable if it is no JSON object or holds a number, date or time
    that cannot be read. Those keep their whole text, with the columns at fault.
    Once either result has been computed, ``found`` has the number of
    ``unreadable`` lines.
    """
    fields = schemas.STORED[name].fields
    texts = ", ".join(f"`{f.name}` string" for f in fields)
    parsed = lines.withColumn("_row", F.from_json("value", f"{texts}, _broken string", {"columnNameOfCorruptRecord": "_broken"}))

    def typed(field) -> Column:
        text, kind = F.col(f"_row.{field.name}"), field.dataType.simpleString()
        shape = {"timestamp_ntz": ISO_TIME, "date": ISO_DATE}.get(kind)
        return (F.when(text.rlike(shape), text.try_cast(kind)) if shape else text.try_cast(kind)).alias(field.name)

    read = parsed.select("value", "_row", F.struct(*[typed(f) for f in fields]).alias("_typed"))
    faults = F.array_compact(F.array(*[
        F.when(F.col(f"_row.{f.name}").isNotNull() & F.col(f"_typed.{f.name}").isNull(), F.lit(f.name)) for f in fields]))
    broken = F.col("_row").isNull() | F.col("_row._broken").isNotNull()
    judged = read.select("value", "_typed", F.when(broken, F.array(F.lit("line"))).otherwise(faults).alias("unreadable"))
    # Counted between parsing and filtering: a filter right on the parsed columns would parse the line again for each of them.
    judged = judged.observe(found or Observation(), F.count_if(F.size("unreadable") > 0).alias("unreadable"))
    return (judged.where(F.size("unreadable") == 0).select("_typed.*"),
            judged.where(F.size("unreadable") > 0).select(F.lit(name).alias("table_name"), "unreadable", F.col("value").alias("line")))


def import_text_store(spark: SparkSession, root: str, live: str | None = None) -> DataFrame:
    """Load the text export at ``root`` into typed tables, which become those of the store ``live`` (a new one by default).

    Unreadable rows are written beside the tables as ``unreadable`` with their
    text and hold up no others. Returns every loaded row with its table's name.
    """
    live = live or fresh_root(spark, "store")
    out = store.version_root(live, "import")
    aside = []
    for name in schemas.STORED_ORDER:
        found = Observation()
        rows, unreadable = typed_rows(spark.read.text(f"{root.rstrip('/')}/{name}"), name, found)
        store.write_table(rows, out, name)
        # Without unreadable lines, the text is not read again.
        aside.append(unreadable.where(F.lit(found.get["unreadable"] > 0)))
    store.write_table(reduce(DataFrame.unionByName, aside), out, "unreadable")
    store.publish(spark, live, out, schemas.STORED_ORDER)
    parts = [df.select(F.lit(name).alias("table_name"), *df.columns) for name, df in read_tables(spark, live).items()]
    order = ["table_name", *dict.fromkeys(c for name in schemas.STORED_ORDER for c in schemas.STORED[name].fieldNames())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*order)


# Tasks that a first run with the default cutoff moves.
ARCHIVE_TASKS_SQL = """
WITH a AS (
  SELECT t.task_id, greatest(t.created_at, (SELECT max(timestamp) FROM messages m WHERE m.task_id = t.task_id)) AS last_activity
  FROM tasks t WHERE t.status = 'completed'
)
SELECT task_id, last_activity, (SELECT count(*) FROM task_assignments p WHERE p.task_id = a.task_id) AS assignments,
       (SELECT count(*) FROM messages m WHERE m.task_id = a.task_id) AS messages
FROM a WHERE last_activity < TIMESTAMP '2026-07-01 00:00:00'
"""
