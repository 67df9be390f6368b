"""Run one job by name: ``python -m kpiloom <job> <data_dir> [--out PATH] [--master URL]``.

Without ``--out`` the result is shown; with it, the result is written as Parquet.
``--root`` names the folder whose tables an ingest or refresh job continues.
"""

from __future__ import annotations

import argparse
import inspect

from kpiloom.plans.catalog import JOBS
from kpiloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kpiloom")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--root", help="folder of the tables that an ingest or refresh job continues")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables, so it takes no --root")
    spark = build_session(args.master)
    df = job(spark, args.data_dir, **({"root": args.root} if args.root else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
