"""The global-order replay equals applying the same requests one by one.

The requests are generated here (made up for the test) from a fixed seed:
accounts that sign up before or after they act, tasks created mid-stream and
then changed or posted to, late rows, and refusals of every kind.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

from edge_rows import EDGE_ASSIGNMENTS, EDGE_MESSAGES, EDGE_TASKS, EDGE_USERS

from tasksmith import schemas
from tasksmith.operators.replay import FEED_RANK, replay_request_log

NAMES = ["ada", "bo", "cy", "di", "ops", "zed", "yan", "Bo", "ghost"]
STATUSES = ["pending", "in_progress", "completed", "followup_needed", "blocked"]
BASE = dt.datetime(2024, 1, 10, 9, 0, 0)


def _generate(seed: int = 7, n: int = 30):
    rnd = random.Random(seed)

    def when(i):
        # Mostly rising with the id; some rows are late.
        return BASE + dt.timedelta(minutes=i * 7 - (45 if rnd.random() < 0.2 else 0), seconds=rnd.randint(0, 5))

    task_ids = [1, 2, 3, 4, 5, 6, 7, 8, 9, 99]
    feeds = {
        "signup_requests": [(i, when(i), rnd.choice(["zed", "yan", "bo", "", "xi"]), "pw",
                             rnd.choice(["pw", "pw", "x"]), rnd.choice([None, "member", "boss"]))
                            for i in range(1, 8)],
        "task_requests": [(i, when(i), rnd.choice(NAMES), rnd.choice(["t", "", " "]), "d",
                           rnd.choice([["cy"], ["zed"], ["cy", "bo", "cy"], ["yan"], [], ["ada"]]),
                           dt.date(2024, 1, rnd.choice([5, 20, 30]))) for i in range(1, n)],
        "self_assign_requests": [(i, when(i), rnd.choice(NAMES), "s", rnd.choice(["d", ""]),
                                  dt.date(2024, 2, 1)) for i in range(1, n // 2)],
        "status_changes": [(i, when(i), rnd.choice(NAMES), rnd.choice(task_ids), rnd.choice(STATUSES))
                           for i in range(1, n)],
        "message_posts": [(i, when(i), rnd.choice(task_ids), rnd.choice(NAMES), rnd.choice(["hi", ""]),
                           rnd.choice([None, "user", "system"])) for i in range(1, n)],
    }
    return feeds


def _digest(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _brute_force(feeds):
    users = {u: (p, r) for u, p, r in EDGE_USERS}
    tasks = {r[0]: list(r) for r in EDGE_TASKS}
    pairs = list(EDGE_ASSIGNMENTS)
    messages = [list(m) for m in EDGE_MESSAGES]
    last_task, last_msg = max(tasks), max(m[0] for m in messages)
    order = []
    for name, rows in feeds.items():
        latest = None
        for row in sorted(rows, key=lambda r: r[0]):
            latest = row[1] if latest is None else max(latest, row[1])
            order.append(((latest, FEED_RANK[name], row[0]), name, row))
    for _, name, row in sorted(order, key=lambda x: x[0]):
        rid, at = row[0], row[1]
        if name == "signup_requests":
            _, _, user, pw, confirm, role = row
            if (pw or "") != (confirm or "") or not user or not pw or user in users:
                continue
            users[user] = (_digest(pw), role or "member")
        elif name in ("task_requests", "self_assign_requests"):
            actor, title, desc = row[2], row[3], row[4]
            names = row[5] if name == "task_requests" else [actor]
            due = row[6] if name == "task_requests" else row[5]
            role = users.get(actor, (None, None))[1]
            if role is None or role == "database" or not title or not desc or not names:
                continue
            if name == "task_requests" and any(users.get(x, (None, None))[1] != "member" for x in names):
                continue
            if due < at.date():
                continue
            last_task += 1
            tasks[last_task] = [last_task, title, desc, actor, due, "pending", at]
            for x in dict.fromkeys(names):
                pairs.append((last_task, x))
            if name == "self_assign_requests":
                last_msg += 1
                messages.append([last_msg, last_task, "System", f"System updated: Task self-assigned by {actor}",
                                 at, "system"])
        elif name == "status_changes":
            _, _, actor, task_id, new = row
            role = users.get(actor, (None, None))[1]
            assignee = (task_id, actor) in pairs
            if task_id not in tasks or role is None or role == "database":
                continue
            if role != "boss" and not assignee:
                continue
            if new not in schemas.STATUSES or tasks[task_id][5] == new:
                continue
            old = tasks[task_id][5]
            tasks[task_id][5] = new
            last_msg += 1
            messages.append([last_msg, task_id, "System", f"System updated: Task status changed from {old} to {new}",
                             at, "system"])
        else:
            _, _, task_id, sender, text, kind = row
            kind = kind or "user"
            if kind == "user":
                role = users.get(sender, (None, None))[1]
                exists = task_id in tasks
                has_rows = any(p[0] == task_id for p in pairs)
                board = (task_id, sender) in pairs or (exists and tasks[task_id][3] == sender and has_rows)
                ok = exists and (role == "boss" or (role not in (None, "boss", "database") and board))
                if not text or not ok:
                    continue
                body = text
            else:
                body = f"{sender} updated: {text}"
            last_msg += 1
            messages.append([last_msg, task_id, sender, body, at, kind])
    return users, tasks, pairs, messages


def test_replay_matches_sequential_application(spark, edge):
    feeds = _generate()
    frames = {name: spark.createDataFrame(rows, schemas.FEEDS[name]) for name, rows in feeds.items()}
    result = replay_request_log(edge, frames)
    users, tasks, pairs, messages = _brute_force(feeds)
    assert sorted(tuple(r) for r in result.tables.users.collect()) == sorted((u, *v) for u, v in users.items())
    assert sorted(tuple(r) for r in result.tables.tasks.collect()) == sorted(tuple(v) for v in tasks.values())
    assert sorted(tuple(r) for r in result.tables.task_assignments.collect()) == sorted(pairs)
    assert sorted(tuple(r) for r in result.tables.messages.collect()) == sorted(tuple(m) for m in messages)
    log = result.log.collect()
    assert len(log) == sum(len(rows) for rows in feeds.values())


def test_replay_with_another_seed(spark, edge):
    feeds = _generate(seed=11, n=40)
    frames = {name: spark.createDataFrame(rows, schemas.FEEDS[name]) for name, rows in feeds.items()}
    result = replay_request_log(edge, frames)
    _, tasks, _, messages = _brute_force(feeds)
    assert sorted(tuple(r) for r in result.tables.tasks.collect()) == sorted(tuple(v) for v in tasks.values())
    assert sorted(tuple(r) for r in result.tables.messages.collect()) == sorted(tuple(m) for m in messages)
