"""Command line: run one job over the tables under a folder and write its result.

    python -m socialpulse list
    python -m socialpulse run top_engagement_rate --root hdfs:///data/social --out hdfs:///reports/top
"""

from __future__ import annotations

import argparse
import inspect

from socialpulse import jobs
from socialpulse.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="socialpulse")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--root", required=True, help="folder holding <table>.parquet for each table")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder, when the cluster names none")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    getattr(jobs, args.job)(spark, args.root).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
