"""The role matrix the task app's pages enforce, applied to batches of requests.

| Action                      | boss      | database | any other role                          |
| view_task, post_message     | any task  | no       | assignee, or creator of an assigned task |
| change_status               | any task  | no       | assignee only                            |
| create_task, self_assign    | yes       | no       | yes                                      |
| team_overview               | yes       | no       | no                                       |
| manage_tables               | no        | yes      | no                                       |

Unknown actors and unknown actions are refused; roles compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasksmith.sources.tables import Tables


def with_task_facts(requests: DataFrame, t: Tables, actor: str, task: str = "task_id") -> DataFrame:
    """Add the facts the matrix needs for (actor, task) pairs.

    ``_role`` (null for an unknown actor), ``_exists``, ``_creator``,
    ``_has_rows`` (the actor created the task and it has assignment rows) and
    ``_is_assignee``. Usernames, task ids and the pairs are unique in their
    tables, so these joins never multiply request rows.

    Only the join with ``tasks`` gathers requests by task alone. Both its sides
    come straight from a shuffle and the next join needs another one, so
    adaptive execution can split the requests of a hot task or without a task.
    """
    roles = t.users.select(F.col("username").alias(actor), F.col("role").alias("_role"))
    tasks = t.tasks.select(F.col("task_id").alias(task), F.lit(True).alias("_exists"),
                           F.col("assigned_by").alias("_creator"))
    assigned = t.task_assignments.select(F.col("task_id").alias(task)).distinct()
    creators = assigned.join(tasks, task).select(task, F.col("_creator").alias(actor), F.lit(False).alias("_is_assignee"))
    assignees = t.task_assignments.select(F.col("task_id").alias(task), F.col("assigned_to").alias(actor),
                                          F.lit(True).alias("_is_assignee"))
    pairs = (assignees.unionByName(creators).where(F.col(actor).isNotNull()).groupBy(task, actor)
             .agg(F.bool_or("_is_assignee").alias("_is_assignee"), F.bool_or(~F.col("_is_assignee")).alias("_has_rows")))
    return (requests.join(roles, actor, "left").join(tasks, task, "left").join(pairs, [task, actor], "left")
            .fillna(False, subset=["_exists", "_has_rows", "_is_assignee"]))


def _other_role() -> Column:
    return F.col("_role").isNotNull() & ~F.col("_role").isin("boss", "database")


def may_view(actor: str) -> Column:
    """View or post in a task: boss on any task, others on their board's tasks.

    Never null: an unknown actor or task gives false.
    """
    board = F.col("_is_assignee") | ((F.col("_creator") == F.col(actor)) & F.col("_has_rows"))
    return F.coalesce(F.col("_exists") & ((F.col("_role") == "boss") | (_other_role() & board)), F.lit(False))


def may_change_status() -> Column:
    allowed = F.col("_exists") & ((F.col("_role") == "boss") | (_other_role() & F.col("_is_assignee")))
    return F.coalesce(allowed, F.lit(False))


def authorize_requests(t: Tables, checks: DataFrame) -> DataFrame:
    facts = with_task_facts(checks, t, "actor")
    role = F.col("_role")
    action = F.col("action")
    allowed = (F.when(action.isin("view_task", "post_message"), may_view("actor"))
               .when(action == "change_status", may_change_status())
               .when(action.isin("create_task", "self_assign"), role.isNotNull() & (role != "database"))
               .when(action == "team_overview", role == "boss")
               .when(action == "manage_tables", role == "database")
               .otherwise(F.lit(False)))
    return facts.select("request_id", "actor", "action", "task_id",
                        F.coalesce(allowed, F.lit(False)).alias("allowed"))


AUTHORIZE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, actor, action, task_id FROM access_checks),
f AS (
  SELECT r.*, u.role,
         t.task_id IS NOT NULL AS ex, t.assigned_by AS creator,
         EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = r.task_id) AS has_rows,
         EXISTS (SELECT 1 FROM task_assignments a WHERE a.task_id = r.task_id AND a.assigned_to = r.actor) AS asg
  FROM r LEFT JOIN users u ON u.username = r.actor LEFT JOIN tasks t ON t.task_id = r.task_id
)
SELECT request_id, actor, action, task_id,
  coalesce(CASE
    WHEN action IN ('view_task', 'post_message') THEN ex AND (role = 'boss' OR
         (role IS NOT NULL AND role NOT IN ('boss', 'database') AND (asg OR (creator = actor AND has_rows))))
    WHEN action = 'change_status' THEN ex AND (role = 'boss' OR
         (role IS NOT NULL AND role NOT IN ('boss', 'database') AND asg))
    WHEN action IN ('create_task', 'self_assign') THEN role IS NOT NULL AND role <> 'database'
    WHEN action = 'team_overview' THEN role = 'boss'
    WHEN action = 'manage_tables' THEN role = 'database'
    ELSE false END, false) AS allowed
FROM f
"""
