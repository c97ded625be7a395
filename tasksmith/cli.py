"""Command line: run one job over a storage root and write its result.

    python -m tasksmith boss_task_board /data/tasks /out/boss_board
    python -m tasksmith sql_select /data/tasks /out/open --set query="SELECT * FROM tasks WHERE status = 'pending'"
    spark-submit --py-files tasksmith.zip -m tasksmith ...   (or a wrapper script)

Write jobs also keep their own outputs under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable

from tasksmith.plans import console, reports, upkeep, writes
from tasksmith.session import build_session
from tasksmith.streaming import jobs as streams

STREAMS = {
    "stream_message_posts": streams.run_message_posts,
    "stream_status_changes": streams.run_status_changes,
    "stream_task_requests": streams.run_task_requests,
    "stream_signups": streams.run_signups,
    "live_thread_stats": streams.run_thread_stats,
    "hourly_login_failures": streams.run_hourly_login_failures,
    "live_user_task_stats": streams.run_user_task_stats,
}


def jobs() -> dict:
    """Every job taking (spark, root), by name."""
    found = {}
    for module in (reports, writes, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    found["sql_select"] = console.sql_select_result
    found.update(STREAMS)
    return found


def parameters(job: Callable, given: list[str]) -> dict:
    """Keyword arguments for ``job`` from ``NAME=VALUE`` texts.

    Text is taken as it stands, times in ISO form, and anything else as JSON.
    Unknown and missing names raise ``ValueError``.
    """
    known = list(inspect.signature(job).parameters.values())[2:]
    texts = dict(text.partition("=")[::2] for text in given)
    if unknown := set(texts) - {p.name for p in known}:
        raise ValueError(f"unknown parameters: {sorted(unknown)}")
    if missing := [p.name for p in known if p.default is p.empty and p.name not in texts]:
        raise ValueError(f"missing parameters: {missing}")
    readers = {"str": str, "dt.datetime": dt.datetime.fromisoformat}
    return {p.name: readers.get(str(p.annotation).removesuffix(" | None"), json.loads)(texts[p.name])
            for p in known if p.name in texts}


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="tasksmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding the tables as {name}.parquet")
    parser.add_argument("out", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; may be repeated")
    args = parser.parse_args(argv)
    try:
        given = parameters(known[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))
    spark = build_session(args.master, f"tasksmith-{args.job}")
    known[args.job](spark, args.root, **given).write.mode("errorifexists").parquet(args.out)
    print(f"{spark.read.parquet(args.out).count()} rows")
    return 0
