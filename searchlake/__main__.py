"""Command-line runner: ``python -m searchlake run JOB --tables DIR --out PATH [--format parquet|csv]``."""

from __future__ import annotations

import argparse

from searchlake.catalog import JOBS
from searchlake.session import build_session


def main(argv=None) -> None:
    """List the jobs, or run one over a folder of tables and write its rows."""
    parser = argparse.ArgumentParser(prog="searchlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its rows")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return
    spark = build_session(f"searchlake-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.tables)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
