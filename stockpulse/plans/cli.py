"""Run one named job from the command line (works under spark-submit).

    python -m stockpulse.plans.cli sales_window /data/raw --param start=2025-12-01 \
        --param end=2025-12-31 --out /data/reports/sales_window

Parameters are passed as ``name=value`` (integers, floats, true/false and
null are read as such; everything else stays text).  With ``--out`` the
result is written as Parquet, otherwise a few rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from stockpulse.plans import queries
from stockpulse.session import build_session, configure


def parse_value(text: str):
    lowered = text.lower()
    if lowered in ("null", "none"):
        return None
    if lowered in ("true", "false"):
        return lowered == "true"
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a stockpulse job")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = parse_value(value)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = configure(SparkSession.builder.getOrCreate())
    result = getattr(queries, args.job)(spark, args.data_dir, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
