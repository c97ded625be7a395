"""Keyed diff and merge of a table with its edited copy, and bulk edits.

All of these run as joins over whole tables: one full outer join on the key
classifies every row as deleted, updated, inserted or unchanged. Edits are
checked against the declared constraints before anything is written, and a
failing check refuses the whole change set.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.operators.quality import blocking_problems
from tasksmith.operators.ranking import max_value, number_rows
from tasksmith.session import fresh_root


class ChangeRefused(ValueError):
    """A change set that would break a blocking constraint; nothing was applied."""


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols, F.lit(True))


def repeated_keys(df: DataFrame, keys: list[str]) -> int:
    filled = _all([F.col(k).isNotNull() for k in keys])
    row = df.where(filled).agg(F.count(F.lit(1)).alias("n"),
                               F.count_distinct(*[F.col(k) for k in keys]).alias("d")).first()
    return int(row["n"]) - int(row["d"])


def _outer(original: DataFrame, edited: DataFrame, keys: list[str]) -> DataFrame:
    cols = original.columns
    o = original.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_o"))
    e = (edited.where(_all([F.col(k).isNotNull() for k in keys]))
         .select(*[F.col(c).alias(f"e_{c}") for c in cols], F.lit(True).alias("_in_e")))
    cond = _all([F.col(f"o_{k}") == F.col(f"e_{k}") for k in keys])
    return o.join(e, cond, "full_outer")


def table_diff(original: DataFrame, edited: DataFrame, keys: list[str]) -> DataFrame:
    """Rows deleted, updated and inserted going from ``original`` to ``edited``.

    Equality is exact and null-safe per column (a trailing space is a
    change). Edited rows with a null key are inserts. A key repeated in
    ``edited`` makes the diff ambiguous and raises :class:`ChangeRefused`.
    """
    dup = repeated_keys(edited, keys)
    if dup:
        raise ChangeRefused(f"edited table repeats {dup} key values")
    cols = original.columns
    values = [c for c in cols if c not in keys]
    j = _outer(original, edited, keys)
    in_o, in_e = F.col("_in_o").isNotNull(), F.col("_in_e").isNotNull()
    same = _all([F.col(f"o_{c}").eqNullSafe(F.col(f"e_{c}")) for c in values])
    kind = (F.when(in_o & ~in_e, F.lit("deleted"))
            .when(~in_o & in_e, F.lit("inserted"))
            .when(~same, F.lit("updated")))
    shown = [F.when(F.col("_in_e").isNotNull(), F.col(f"e_{c}")).otherwise(F.col(f"o_{c}")).alias(c)
             for c in cols]
    changes = j.select(kind.alias("change_type"), *shown).where(F.col("change_type").isNotNull())
    new_rows = (edited.where(~_all([F.col(k).isNotNull() for k in keys]))
                .select(F.lit("inserted").alias("change_type"), *cols))
    return changes.unionByName(new_rows)


@dataclass
class MergeResult:
    table: DataFrame
    deleted: int
    updated: int
    inserted: int


def _ordered_all(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in df.columns]


def apply_changes(target: DataFrame, edited: DataFrame, keys: list[str], table: str,
                  last_id: int | None = None, id_column: str | None = None) -> MergeResult:
    """Merge an edited copy into ``target``: deletes, updates, then inserts.

    Updates take every non-key column from the edited row, nulls included.
    Rows with a null surrogate key (``id_column``) get fresh consecutive ids
    after ``last_id`` (default: the largest id in ``target``). The result is
    checked for nulls in required columns and repeated keys; any problem
    raises :class:`ChangeRefused` and nothing is returned to write.
    """
    dup = repeated_keys(edited, keys)
    if dup:
        raise ChangeRefused(f"edited table repeats {dup} key values")
    cols = target.columns
    values = [c for c in cols if c not in keys]
    j = _outer(target, edited, keys)
    in_o, in_e = F.col("_in_o").isNotNull(), F.col("_in_e").isNotNull()
    same = _all([F.col(f"o_{c}").eqNullSafe(F.col(f"e_{c}")) for c in values])
    tally = j.agg(F.count_if(in_o & ~in_e).alias("d"), F.count_if(in_o & in_e & ~same).alias("u"),
                  F.count_if(~in_o & in_e).alias("i")).first()
    kept = j.where(in_e).select(*[F.col(f"e_{c}").alias(c) for c in cols])
    fresh = edited.where(~_all([F.col(k).isNotNull() for k in keys]))
    new_count = 0
    if id_column is not None:
        start = (last_id if last_id is not None else max_value(target, id_column)) + 1
        fresh = number_rows(fresh.drop(id_column), _ordered_all(fresh.drop(id_column)), start, id_column)
    result = kept.unionByName(fresh.select(*cols))
    problems = blocking_problems(result, table)
    if problems:
        raise ChangeRefused(f"change set refused: {problems}")
    new_count = fresh.count()
    return MergeResult(result, int(tally["d"]), int(tally["u"]), int(tally["i"]) + new_count)


def merge_edits(original: DataFrame, edited: DataFrame, live: DataFrame, keys: list[str], table: str, id_column: str,
                last_id: int) -> MergeResult:
    """Bring the edits that turned ``original`` into ``edited`` into ``live``, which others may have changed since.

    A delete or update of a row that ``live`` no longer has does nothing. An
    update takes every other column from the edited row. New rows keep the id
    they were given; those without one get ids above ``last_id`` and above all
    ids in the three tables. All other live rows stay as they are. A null in a
    required column or a repeated key refuses everything (:class:`ChangeRefused`).

    The changes are written to the shared work folder first: they are few as a
    rule, and finding them takes a join of two whole tables, which counting,
    checking and writing the result would each do again.
    """
    found, path = table_diff(original, edited, keys), fresh_root(live.sparkSession, "changes")
    found.write.parquet(path)
    changes = live.sparkSession.read.schema(found.schema).parquet(path)
    cols = live.columns
    edits = changes.where(F.col("change_type").isin("deleted", "updated")).select(
        *keys, F.col("change_type").alias("_change"), F.struct(*cols).alias("_new"))
    met = live.join(edits, keys, "left")
    tally = met.agg(F.count_if(F.col("_change") == "deleted").alias("d"), F.count_if(F.col("_change") == "updated").alias("u")).first()
    stays = met.where(F.col("_change").isNull() | (F.col("_change") == "updated")).select(
        *[F.when(F.col("_change").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in cols])
    added = changes.where("change_type = 'inserted'").select(*cols)
    # Rows of ``edited`` that are not among the changes are in ``original`` too.
    start = max(last_id, *[max_value(df, id_column) for df in (original, changes, live)]) + 1
    blank = added.where(F.col(id_column).isNull()).drop(id_column)
    numbered = number_rows(blank, _ordered_all(blank), start, id_column)
    added = added.where(F.col(id_column).isNotNull()).unionByName(numbered.select(*cols))
    result = stays.unionByName(added)
    problems = blocking_problems(result, table)
    if problems:
        raise ChangeRefused(f"save refused: {problems}")
    return MergeResult(result, int(tally["d"]), int(tally["u"]), added.count())


def key_changes(current: DataFrame, earlier: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose rows differ between two states of a table, and what going back to ``earlier`` would do to them.

    ``change`` is ``remove`` for a key that only ``current`` has, ``bring_back``
    for one that only ``earlier`` has, and ``revert`` where other columns differ.
    Null keys equal each other. Of equal rows one counts, however often they occur.
    """
    rows = (current.withColumn("_now", F.lit(True)).unionByName(earlier.withColumn("_now", F.lit(False)))
            .groupBy(*current.columns).agg(F.bool_or("_now").alias("_now"), F.bool_or(~F.col("_now")).alias("_then")))
    per_key = rows.groupBy(*keys).agg(F.bool_or("_now").alias("_now"), F.bool_or("_then").alias("_then"),
                                      F.bool_and(F.col("_now") & F.col("_then")).alias("_same"))
    change = F.when(~F.col("_then"), F.lit("remove")).when(~F.col("_now"), F.lit("bring_back")).otherwise(F.lit("revert"))
    return per_key.where(~F.col("_same")).select(change.alias("change"), *keys)


def insert_rows(target: DataFrame, rows: DataFrame, table: str, id_column: str,
                last_id: int | None = None) -> MergeResult:
    """Append ``rows``, giving those with a null id consecutive ids after ``last_id``."""
    start = (last_id if last_id is not None else max_value(target, id_column)) + 1
    given = rows.where(F.col(id_column).isNotNull())
    blank = rows.where(F.col(id_column).isNull()).drop(id_column)
    numbered = number_rows(blank, _ordered_all(blank), start, id_column)
    added = given.unionByName(numbered.select(*rows.columns))
    problems = blocking_problems(added, table)
    if problems:
        raise ChangeRefused(f"insert refused: {problems}")
    result = target.unionByName(added.select(*target.columns))
    if target.columns and repeated_keys(result, schemas.KEYS[table]):
        raise ChangeRefused("insert refused: a key would repeat")
    return MergeResult(result, 0, 0, added.count())


@dataclass
class EditResult:
    table: DataFrame
    rows_affected: int


def update_where(df: DataFrame, table: str, predicate: str, assignments: dict[str, str]) -> EditResult:
    """Set ``assignments`` (column -> SQL expression) where ``predicate`` is true.

    Every assignment is computed from the old row. A null predicate leaves the
    row unchanged. Refused (:class:`ChangeRefused`) if a required column would
    become null or a key would repeat.
    """
    unknown = set(assignments) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    hit = F.coalesce(F.expr(predicate), F.lit(False))
    new = df.select(*[F.when(hit, F.expr(assignments[c])).otherwise(F.col(c)).alias(c)
                      if c in assignments else F.col(c) for c in df.columns])
    touched_required = [c for c in assignments if c in schemas.REQUIRED.get(table, [])]
    checks = [F.count_if(hit).alias("n")]
    checks += [F.count_if(hit & F.expr(assignments[c]).isNull()).alias(c) for c in touched_required]
    row = df.agg(*checks).first()
    nulls = {c: int(row[c]) for c in touched_required if row[c]}
    if nulls:
        raise ChangeRefused(f"update refused: nulls in {nulls}")
    if set(assignments) & set(schemas.KEYS.get(table, [])) and repeated_keys(new, schemas.KEYS[table]):
        raise ChangeRefused("update refused: a key would repeat")
    return EditResult(new, int(row["n"]))


def delete_where(df: DataFrame, predicate: str) -> EditResult:
    """Remove rows where ``predicate`` is true; false or null keeps the row."""
    hit = F.coalesce(F.expr(predicate), F.lit(False))
    n = df.agg(F.count_if(hit)).first()[0]
    return EditResult(df.where(~hit), int(n))


TABLE_DIFF_SQL = """
SELECT 'deleted' AS change_type, o.* FROM tasks o
WHERE o.task_id NOT IN (SELECT task_id FROM task_edits WHERE task_id IS NOT NULL)
UNION ALL
SELECT 'inserted', e.* FROM task_edits e
WHERE e.task_id IS NULL OR e.task_id NOT IN (SELECT task_id FROM tasks)
UNION ALL
SELECT 'updated', e.* FROM task_edits e JOIN tasks o ON o.task_id = e.task_id
WHERE o.title IS DISTINCT FROM e.title OR o.description IS DISTINCT FROM e.description
   OR o.assigned_by IS DISTINCT FROM e.assigned_by OR o.due_date IS DISTINCT FROM e.due_date
   OR o.status IS DISTINCT FROM e.status OR o.created_at IS DISTINCT FROM e.created_at
"""

DELETE_WHERE_SQL = """
SELECT * FROM messages WHERE NOT coalesce(message_type <> 'user', false)
"""

UPDATE_WHERE_SQL = """
SELECT task_id, title, description, assigned_by, due_date,
       CASE WHEN coalesce(status = 'blocked', false) THEN 'followup_needed' ELSE status END AS status,
       created_at
FROM tasks
"""
