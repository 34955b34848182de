"""Run one job over a data folder and print or write its result.

    python -m rxledger claim_metrics /data/claims_tables
    python -m rxledger --list
    python -m rxledger most_prescribed_quantities /data/claims_tables --out /data/out/quantities
    python -m rxledger --files /in/claims /in/reversals /in/pharmacies --out /data/out/reports

The data folder holds the tables as ``<name>.parquet``. Jobs that keep state or
write reports use the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from rxledger.plans.catalog import JOBS
from rxledger.plans.claim_reports import run_delivered_files
from rxledger.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="rxledger", description="Run a claims analytics job.")
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as JSON records here instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--files", nargs=3, metavar=("CLAIMS", "REVERSALS", "PHARMACIES"), help="write all reports from these folders of delivered files to --out")
    args = parser.parse_args()
    if args.files:
        if not args.out:
            parser.error("--files needs --out")
        print(run_delivered_files(build_session(), *args.files, args.out))
        return
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    spark = build_session()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").option("ignoreNullFields", "false").json(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
