"""Run one job from the command line.

    python -m clicklens visit_length_distribution --data-dir /data/clickstream --task-id 12
    python -m clicklens daily_action_load --data-dir /data/clickstream \\
        --fact-location hdfs:///warehouse/user_visit_session --day 2026-04-28

Table jobs read the tables of --data-dir.  Fact-table jobs load the
action_log_lines of --data-dir into the partitioned table stored at
--fact-location; without --day they load today's date at UTC+8, the zone of
the daily log directories.  The result is shown, or written as Parquet with
--out.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from clicklens.plans import activity, audience, catalog, etl, ingest, reports, tasks
from clicklens.session import build_session
from clicklens.sources.fact_table import register_fact_table
from clicklens.sources.tables import read_table
from clicklens.streaming import counts, ingest as stream_ingest
from clicklens.workspace import unique_name

TABLE_JOB_MODULES = [ingest, tasks, audience, activity, catalog, reports, counts, stream_ingest]
FACT_TABLE_JOBS = {"daily_action_load", "partition_append", "partition_drop", "backfill_action_load"}


def find_job(name: str):
    for module in TABLE_JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="clicklens", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--task-id", type=int)
    p.add_argument("--day", type=dt.date.fromisoformat)
    p.add_argument("--fact-location", help="storage of the partitioned fact table (fact-table jobs)")
    p.add_argument("--out", help="write the result as Parquet here instead of showing it")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    args = p.parse_args(argv)

    spark = build_session(f"clicklens-{args.job}", args.master)
    if args.job in FACT_TABLE_JOBS:
        day = args.day or dt.datetime.now(dt.timezone(dt.timedelta(hours=8))).date()
        if not args.fact_location:
            raise SystemExit("--fact-location is required for fact-table jobs")
        table = register_fact_table(spark, unique_name("user_visit_session"), args.fact_location)
        lines = read_table(spark, args.data_dir, "action_log_lines")
        if args.job == "backfill_action_load":
            result = etl.backfill_action_load(spark, table, lines, f"{args.fact_location.rstrip('/')}/_loaded_days")
        elif args.job == "partition_drop":
            result = etl.partition_drop(spark, table, day)
        else:
            result = getattr(etl, args.job)(spark, table, lines, day)
    else:
        job = find_job(args.job)
        params = inspect.signature(job).parameters
        kwargs = {}
        if args.task_id is not None and "task_id" in params:
            kwargs["task_id"] = args.task_id
        if args.day is not None and "day" in params:
            kwargs["day"] = args.day
        result = job(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
