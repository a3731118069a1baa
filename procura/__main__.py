"""Run one job from the command line and write or show its result.

    python -m procura JOB DATA_DIR [--out PATH] [--format parquet|csv] [--local N] [--show N] [--as-of DATE]
                             [--thresholds JSON]

``JOB`` is any function of ``procura.jobs`` taking ``(spark, data_dir)``, such as
``purchase_fact`` or ``anomaly_report``.  Without ``--out`` the first rows are shown.
Reports that age documents do so as of today, or of the date given with ``--as-of``.
``--thresholds '{"price_tolerance": 0.1}'`` changes those of the anomaly jobs.
``--local N`` starts a local session with N cores; otherwise the session comes from
``spark-submit`` and its configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json

from pyspark.sql import SparkSession

from procura import jobs
from procura.session import local_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        runnable = ([p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not p.empty for p in params[2:]))
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and runnable:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m procura", description="Run one procurement analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result to this new path (an existing path is an error)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--local", type=int, metavar="N", help="run on a local session with N cores")
    parser.add_argument("--show", type=int, default=20, metavar="N", help="rows to show without --out")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), metavar="YYYY-MM-DD",
                        help="date of reports that age documents (default: today)")
    parser.add_argument("--thresholds", type=json.loads, metavar="JSON", help="thresholds of the anomaly jobs, by name")
    args = parser.parse_args(argv)

    spark = local_session(cores=args.local) if args.local else SparkSession.builder.getOrCreate()
    job = getattr(jobs, args.job)
    taken = inspect.signature(job).parameters
    if args.thresholds is not None and "thresholds" not in taken:
        parser.error(f"{args.job} has no thresholds")
    options = {k: v for k, v in (("as_of", args.as_of), ("thresholds", args.thresholds)) if k in taken}
    result = job(spark, args.data_dir, **options)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
