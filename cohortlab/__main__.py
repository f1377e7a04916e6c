"""Command line: run the scheduled screening report, one named job, or one stream job.

    python -m cohortlab report --root /data/screening --out /data/reports/2026-01-01
    python -m cohortlab run outcome_by_cp --root /data/screening --out /data/results/outcome_by_cp
    python -m cohortlab stream curate_exams --source /data/landing/exams --tables /data/tables \\
        --checkpoint /data/state/curate_exams
"""

from __future__ import annotations

import argparse

from cohortlab.plans import (charts, clinical, csv_jobs, deployed, exploration, extracts, modeling, outlook, pipeline,
                             profiling, statistics, validation)
from cohortlab.session import build_session
from cohortlab.streaming.jobs import STREAM_JOBS, run_stream_job

MODULES = [exploration, charts, profiling, clinical, modeling, deployed, extracts, statistics, csv_jobs, validation, outlook]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlab")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run every stage and write every output table")
    report.add_argument("--root", required=True, help="folder holding <table>.parquet for each input table")
    report.add_argument("--out", required=True, help="folder for the report's tables")
    run = sub.add_parser("run", help="run one named job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--root", required=True)
    run.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="consume all that has arrived for one stream job, then stop")
    stream.add_argument("job", type=lambda name: name.removeprefix("stream_"), choices=sorted(STREAM_JOBS),
                        help="with or without stream_ before it")
    stream.add_argument("--source", required=True, help="folder or pattern where Parquet files land")
    stream.add_argument("--tables", required=True, help="folder of the job's result tables")
    stream.add_argument("--checkpoint", required=True, help="folder of the job's progress")
    stream.add_argument("--trees", help="stored tree nodes, for score_exams")
    stream.add_argument("--sites", help="table of clinics, for silent_sites")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        pipeline.run_screening_report(spark, args.root, args.out).show(100, truncate=False)
    elif args.command == "stream":
        rows = run_stream_job(spark, args.job, args.source, args.tables, args.checkpoint, args.trees, args.sites)
        print(f"{args.job}: {rows} rows")
    else:
        find_job(args.job)(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
