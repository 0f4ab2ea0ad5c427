"""Run one job from the command line.

    python -m fieldhouse top_performers /data/league --param season=2025 --param week=5 --show 10
    python -m fieldhouse daily_warehouse_load /data/league --param warehouse_root=/data/warehouse
    python -m fieldhouse weekly_player_points /data/league --out /data/results/weekly_points_20260901

``--out`` writes the result as Parquet to a new folder (it must not exist yet); ``--show`` prints rows.
Parameter values are read as integers when they look like integers, else as text.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from fieldhouse import jobs
from fieldhouse.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        key, _, value = item.partition("=")
        params[key] = (dt.datetime.fromisoformat(value) if key == "as_of"
                       else int(value) if value.lstrip("-").isdigit() else value)
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldhouse", description="Run one fieldhouse job over a table folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet datasets")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: spark-submit's, else local[*])")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.root, **parse_params(args.param))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()



if __name__ == "__main__":
    main()
