"""Run one job from the command line (or through ``spark-submit``).

    python -m nimbuspark warehouse_full_load /data/feed
    python -m nimbuspark forecast_bias /data/feed --show
    python -m nimbuspark forecast_error_by_lead_days /data/feed --output /data/reports/lead_days
    python -m nimbuspark stream_forecast_history_hour_latest /data/landing --every "1 minute"

Loads store their tables themselves (``--target`` chooses the folder); for
other jobs ``--output`` writes the result as Parquet and ``--show`` prints
the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from nimbuspark import jobs
from nimbuspark.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "feed_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nimbuspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names(), metavar="job", help="job name, e.g. warehouse_full_load")
    parser.add_argument("feed_dir", help="folder holding <table>.parquet for each feed table")
    parser.add_argument("--target", help="warehouse folder for jobs that store tables")
    parser.add_argument("--output", help="write the job's result here as Parquet")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print the first rows")
    parser.add_argument("--every", help="stream jobs: keep running, one micro-batch per interval "
                                        "(e.g. '1 minute'); without it they process what is there and stop")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"nimbuspark-{args.job}")
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.target and "target" in params:
        kwargs["target"] = args.target
    if args.every and "every" in params:
        kwargs["every"] = args.every
    result = fn(spark, args.feed_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
