"""Run the monitor as a scheduled job: ``python -m daymon run ...``.

Examples::

    # Yesterday in the target's time zone: audit, upsert into the log, gate.
    python -m daymon run --tables /data/tables --log /data/monitor/audit_log --target 1

    # Reprocess a range in one plan and one write.
    python -m daymon run --tables /data/tables --log /data/monitor/audit_log \\
        --target 1 --start 2025-05-01 --end 2025-05-31 --backfill

The target's table, columns, allow-list, look-back, ratios and time zone come
from the ``monitor_targets`` table in the tables folder.  The exit status is
non-zero when the gate fails, after the log has been written.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from .operators.alerts import DataQualityError
from .plans import jobs, runs
from .sources.tables import load_targets, read_monitor_targets, spec_from_target


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daymon", description="Data-quality monitor for daily metrics")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="audit, upsert into the stored log, then gate")
    run.add_argument("--tables", required=True, help="folder holding the monitored tables and monitor_targets")
    run.add_argument("--log", required=True, help="path of the stored audit log")
    run.add_argument("--target", type=int, required=True, help="target_id in monitor_targets")
    run.add_argument("--start", help="first day of a range, yyyy-MM-dd")
    run.add_argument("--end", help="report day, yyyy-MM-dd; default yesterday in the target's zone")
    run.add_argument("--backfill", action="store_true", help="audit every day of start..end")
    run.add_argument("--run-ts", help="run time (ISO); default now")
    run.add_argument("--keep-empty-days", action="store_true", help="log days without source rows")
    run.add_argument("--include-gaps", action="store_true", help="also fail on missing days")
    return parser


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("daymon").getOrCreate()
    target = load_targets(read_monitor_targets(spark, args.tables), active_only=False, target_id=args.target)
    if not target:
        print(f"no monitor target {args.target}", file=sys.stderr)
        return 2
    spec = spec_from_target(target[0])
    source = jobs.monitored_source(spark, args.tables, spec)
    try:
        result = runs.run_monitor(
            spark,
            source,
            spec,
            args.log,
            start=args.start,
            end=args.end,
            run_ts=args.run_ts,
            backfill=args.backfill,
            keep_empty_days=args.keep_empty_days,
            include_gaps=args.include_gaps,
        )
    except DataQualityError as failure:
        print(json.dumps(failure.summary, default=str))
        return 1
    for gate in result.gates:
        print(json.dumps(gate, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
