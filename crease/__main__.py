"""Command-line runner: ``python -m crease <area>.<job> <data_dir> [--out PATH] [--show N] [--set k=v ...]``.

``<area>.<job>`` names a job in :mod:`crease.plans`, for example
``stages.match_top11`` or ``impact.all_players_impact``. The result is written
as Parquet to ``--out`` when given, otherwise its first rows are printed. The
session is taken as configured by ``spark-submit`` (or a local one is built).
Extra ``--set name=value`` pairs are passed to the job as keyword arguments,
converted to the type of the parameter's default (``[a,b]`` gives a list).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from pyspark.sql import SparkSession

from crease.session import build_session


def _value(text: str, default):
    """Converts ``text`` to the type of the parameter's default (text when there is none)."""
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    if isinstance(default, (list, tuple)) or text.startswith("["):
        return [part.strip() for part in text.strip("[]").split(",") if part.strip()]
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crease", description="Run one crease job over a data folder.")
    parser.add_argument("job", help="<area>.<job>, e.g. stages.match_top11")
    parser.add_argument("data_dir", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    args = parser.parse_args(argv)
    area, _, name = args.job.rpartition(".")
    module = importlib.import_module(f"crease.plans.{area}")
    job = getattr(module, name)
    params = dict(item.split("=", 1) for item in args.set)
    accepted = inspect.signature(job).parameters
    unknown = set(params) - set(accepted)
    if unknown:
        parser.error(f"{args.job} takes no parameter {sorted(unknown)}")
    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session(master=None, shuffle_partitions=None)
    result = job(spark, args.data_dir, **{k: _value(v, accepted[k].default) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
