"""Replay every request feed in one global order against the starting tables.

Request ids are per feed, so the global order needs a common axis. Each
request's position is (effective time, feed rank, request_id), where the
effective time is the latest ``requested_at`` among the feed's requests up to
its id: within a feed, requests stay in id order even when they arrive late,
and across feeds they interleave by time. Feed ranks break exact ties:
sign-ups, new tasks, self-assignments, status changes, then message posts.

Each request is judged against the tables as they stand at its position: an
account exists from its accepted sign-up on, a task (with its assignments)
from its creation on. These facts are joined as timelines, each row carrying
the position ``_since`` from which it holds (null for stored rows), so a
request sees exactly the facts with ``_since`` before its own position.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasksmith import schemas
from tasksmith.functions import columns as X
from tasksmith.operators import accounts, workflow
from tasksmith.operators.ranking import max_value, number_rows, running_max
from tasksmith.sources.tables import Tables

FEED_RANK = {"signup_requests": 0, "task_requests": 1, "self_assign_requests": 2,
             "status_changes": 3, "message_posts": 4}

LOG_COLUMNS = ["feed", "request_id", "effective_at", "outcome", "reject_reason", "task_id", "message_id"]


@dataclass
class ReplayResult:
    """The tables afterwards, a row per request, and what was added to users, assignments and messages."""

    tables: Tables
    log: DataFrame
    added: dict[str, DataFrame]


def _positioned(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add ``_at`` (effective time) and ``_pos`` (global position) to every feed.

    The running maxima of all feeds are computed in one keyed pass.
    """
    times = reduce(lambda a, b: a.unionByName(b), [
        feeds[name].select(F.lit(name).alias("_feed"), "request_id", "requested_at") for name in FEED_RANK])
    # Narrow (feed, id, time) rows, written once so each feed's branch reads the same copy.
    timed = running_max(times, ["_feed"], "request_id", "requested_at", "_at").checkpoint(eager=True)
    out = {}
    for name in FEED_RANK:
        at = timed.where(F.col("_feed") == name).select("request_id", "_at")
        out[name] = feeds[name].join(at, "request_id").withColumn(
            "_pos", F.struct(F.col("_at").alias("at"), F.lit(FEED_RANK[name]).alias("feed"),
                             F.col("request_id").alias("id")))
    return out


def _holds(since: str = "_since") -> Column:
    """The fact holds at the request's position."""
    return F.col(since).isNull() | (F.col(since) < F.col("_pos"))


def _users_timeline(t: Tables, signups: DataFrame, accepted: DataFrame) -> DataFrame:
    pos = signups.select("request_id", "_pos")
    added = accepted.join(pos, "request_id").select("username", "role", F.col("_pos").alias("_since"))
    stored = t.users.select("username", "role", F.lit(None).cast(added.schema["_since"].dataType).alias("_since"))
    return stored.unionByName(added)


def _with_actor(requests: DataFrame, users_tl: DataFrame, actor: str) -> DataFrame:
    """Add ``_role``: the actor's role if the account exists at the request's position."""
    tl = users_tl.select(F.col("username").alias(actor), F.col("role").alias("_r"), F.col("_since").alias("_us"))
    return (requests.join(tl, actor, "left")
            .withColumn("_role", F.when(F.col("_us").isNull() | (F.col("_us") < F.col("_pos")), F.col("_r")))
            .drop("_r", "_us"))


def _creations(t: Tables, tasks_req: DataFrame, self_req: DataFrame, users_tl: DataFrame) -> DataFrame:
    """Judge new-task and self-assignment requests as of their positions."""
    members = (users_tl.where(F.col("role") == "member")
               .select(F.col("username").alias("_name"), "_since", F.lit(True).alias("_member")))
    member_now = F.coalesce(F.col("_member") & _holds(), F.lit(False))
    elements = (tasks_req.select("request_id", "_pos", F.explode("assigned_to").alias("_name"))
                .join(members, "_name", "left")
                .groupBy("request_id")
                .agg(F.max(~member_now).alias("_bad")))
    missing_list = F.col("assigned_to").isNull() | (F.size("assigned_to") == 0)
    both = (tasks_req.select("request_id", "requested_at", "_at", "_pos", "actor", "title", "description",
                             "assigned_to", "due_date", F.lit("task_requests").alias("feed"))
            .join(elements, "request_id", "left")
            .unionByName(self_req.select("request_id", "requested_at", "_at", "_pos", "actor", "title",
                                         "description", F.array("actor").alias("assigned_to"), "due_date",
                                         F.lit("self_assign_requests").alias("feed"),
                                         F.lit(False).alias("_bad"))))
    judged = _with_actor(both, users_tl, "actor")
    is_tasks = F.col("feed") == "task_requests"
    reason = (F.when(F.col("_role").isNull() | (F.col("_role") == "database"), F.lit("not_allowed"))
              .when(X.is_empty("title") | X.is_empty("description") | (is_tasks & missing_list),
                    F.lit("missing_field"))
              .when(is_tasks & F.coalesce("_bad", F.lit(False)), F.lit("assignee_not_member"))
              .when(F.col("due_date").isNull() | (F.col("due_date") < F.to_date("requested_at")),
                    F.lit("due_date_invalid")))
    return judged.withColumn("reject_reason", reason)


def _task_timelines(t: Tables, created: DataFrame):
    """(tasks, has-rows, pairs) timelines: stored rows hold always, created ones from creation."""
    since_type = created.schema["_pos"].dataType
    never = F.lit(None).cast(since_type)
    tasks_tl = (t.tasks.select("task_id", F.col("assigned_by").alias("_creator"), F.col("status").alias("_stored"),
                               never.alias("_since"))
                .unionByName(created.select("task_id", F.col("actor").alias("_creator"),
                                            F.lit("pending").alias("_stored"), F.col("_pos").alias("_since"))))
    stored_rows = t.task_assignments.select("task_id").distinct().select("task_id", never.alias("_since"))
    rows_tl = stored_rows.unionByName(created.select("task_id", F.col("_pos").alias("_since"))) \
        .groupBy("task_id").agg(F.min("_since").alias("_since"))
    stored_pairs = (t.task_assignments.where(F.col("assigned_to").isNotNull())
                    .select("task_id", "assigned_to").distinct().select("task_id", "assigned_to", never.alias("_since")))
    new_pairs = created.select("task_id", F.explode(F.array_distinct("assigned_to")).alias("assigned_to"),
                               F.col("_pos").alias("_since"))
    pairs_tl = stored_pairs.unionByName(new_pairs).groupBy("task_id", "assigned_to") \
        .agg(F.min("_since").alias("_since"))
    return tasks_tl, rows_tl, pairs_tl


def _with_task_facts(requests: DataFrame, users_tl: DataFrame, timelines, actor: str) -> DataFrame:
    tasks_tl, rows_tl, pairs_tl = timelines
    r = _with_actor(requests, users_tl, actor)
    facts = tasks_tl.withColumnRenamed("_since", "_ts").join(
        rows_tl.withColumnRenamed("_since", "_rs").withColumn("_any", F.lit(True)), "task_id", "left")
    r = (r.join(facts, "task_id", "left")
         .withColumn("_exists", F.col("_creator").isNotNull() & (F.col("_ts").isNull() | (F.col("_ts") < F.col("_pos"))))
         .withColumn("_has_rows", F.coalesce(F.col("_any") & (F.col("_rs").isNull() | (F.col("_rs") < F.col("_pos"))),
                                              F.lit(False))))
    pairs = pairs_tl.select("task_id", F.col("assigned_to").alias(actor), F.col("_since").alias("_ps"),
                            F.lit(True).alias("_pair"))
    r = (r.join(pairs, ["task_id", actor], "left")
         .withColumn("_is_assignee", F.coalesce(F.col("_pair") & (F.col("_ps").isNull() | (F.col("_ps") < F.col("_pos"))),
                                                F.lit(False))))
    return r.fillna(False, subset=["_exists"])


def replay_request_log(t: Tables, feeds: dict[str, DataFrame], last_task_id: int | None = None,
                       last_message_id: int | None = None) -> ReplayResult:
    """Apply sign-ups, new tasks, self-assignments, status changes and posts in global order."""
    f = _positioned(feeds)
    accepted_signups, _, _ = accounts.register_users(t.users, feeds["signup_requests"])
    users_tl = _users_timeline(t, f["signup_requests"], accepted_signups).checkpoint(eager=True)

    # Judged requests are used several times each, so they are written once.
    judged_new = _creations(t, f["task_requests"], f["self_assign_requests"], users_tl).checkpoint()
    last_task = last_task_id if last_task_id is not None else max_value(t.tasks, "task_id")
    created = number_rows(judged_new.where(F.col("reject_reason").isNull()),
                          [F.col("_pos")], last_task + 1, "task_id")
    created = created.withColumn("assigned_to", X.dedupe_keep_order("assigned_to"))
    timelines = _task_timelines(t, created)

    # Both feeds are judged by the same facts about tasks, which are as large as the tables and so are gathered once.
    asked = (f["status_changes"].withColumns({"_feed": F.lit("status_changes"), "_who": F.col("actor")})
             .unionByName(f["message_posts"].withColumns({"_feed": F.lit("message_posts"), "_who": F.col("sender"),
                                                          "_type": F.coalesce("message_type", F.lit("user"))}), allowMissingColumns=True))
    is_change = F.col("_feed") == "status_changes"
    judged = (_with_task_facts(asked, users_tl, timelines, "_who")
              .withColumn("reject_reason", F.when(is_change, workflow._status_refusal()).otherwise(workflow._post_refusal())).checkpoint())
    changes, posts = judged.where(is_change), judged.where(~is_change)
    allowed = changes.where(F.col("reject_reason").isNull())
    stored_status = timelines[0].select("task_id", F.col("_stored").alias("status"))
    chained = workflow.status_chain(allowed.select("request_id", "requested_at", "_at", "_pos", "task_id",
                                                   "new_status"), stored_status)
    applied = chained.where(F.col("new_status") != F.col("old_status"))

    ok_posts = posts.where(F.col("reject_reason").isNull())

    sys_ = F.lit(schemas.SYSTEM_SENDER)
    new_messages = reduce(lambda a, b: a.unionByName(b), [
        created.where(F.col("feed") == "self_assign_requests").select(
            F.lit("self_assign_requests").alias("feed"), "request_id", "_pos", "task_id", sys_.alias("sender"),
            X.self_assign_text("actor").alias("message"), F.col("requested_at").alias("timestamp"),
            F.lit("system").alias("message_type")),
        applied.select(F.lit("status_changes").alias("feed"), "request_id", "_pos", "task_id", sys_.alias("sender"),
                       X.status_change_text("old_status", "new_status").alias("message"),
                       F.col("requested_at").alias("timestamp"), F.lit("system").alias("message_type")),
        ok_posts.select(F.lit("message_posts").alias("feed"), "request_id", "_pos", "task_id", "sender",
                        F.when(F.col("_type") == "system", X.system_post_text("sender", "message"))
                        .otherwise(F.col("message")).alias("message"),
                        F.col("requested_at").alias("timestamp"), F.col("_type").alias("message_type")),
    ])
    last_msg = last_message_id if last_message_id is not None else max_value(t.messages, "message_id")
    numbered = number_rows(new_messages, [F.col("_pos")], last_msg + 1, "message_id")

    final_status = allowed.groupBy("task_id").agg(F.max_by("new_status", "_pos").alias("_final"))
    new_tasks = (t.tasks.unionByName(created.select(
        "task_id", "title", "description", F.col("actor").alias("assigned_by"), "due_date",
        F.lit("pending").alias("status"), F.col("requested_at").alias("created_at")))
        .join(final_status, "task_id", "left")
        .withColumn("status", F.coalesce("_final", "status")).select(*schemas.TASKS.fieldNames()))
    added = {
        "users": accepted_signups.select(*schemas.USERS.fieldNames()),
        "task_assignments": created.select("task_id", F.explode("assigned_to").alias("assigned_to")),
        "messages": numbered.select(*schemas.MESSAGES.fieldNames()),
    }
    tables = Tables(tasks=new_tasks, **{name: t.get(name).unionByName(rows) for name, rows in added.items()})

    null_id = F.lit(None).cast("bigint")
    signups_judged = accounts.validate_signups(t.users, feeds["signup_requests"]).join(
        f["signup_requests"].select("request_id", "_at"), "request_id")
    msg_ids = numbered.select("feed", "request_id", "message_id")
    log = reduce(lambda a, b: a.unionByName(b), [
        signups_judged.select(F.lit("signup_requests").alias("feed"), "request_id", "_at", "reject_reason",
                              null_id.alias("task_id")),
        judged_new.join(created.select("request_id", "feed", "task_id"), ["request_id", "feed"], "left")
        .select("feed", "request_id", "_at", "reject_reason", "task_id"),
        changes.select(F.lit("status_changes").alias("feed"), "request_id", "_at", "reject_reason", "task_id"),
        posts.select(F.lit("message_posts").alias("feed"), "request_id", "_at", "reject_reason", "task_id"),
    ]).join(msg_ids, ["feed", "request_id"], "left")
    log = log.select("feed", "request_id", F.col("_at").alias("effective_at"),
                     F.when(F.col("reject_reason").isNull(), F.lit("applied")).otherwise(F.lit("refused"))
                     .alias("outcome"), "reject_reason", "task_id", "message_id")
    return ReplayResult(tables, log, added)
