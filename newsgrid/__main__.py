"""Command line: run one named job over a data folder and store its result.

    python -m newsgrid list
    python -m newsgrid run theme_daily_tone s3a://bucket/news/2018 s3a://bucket/out/theme_daily_tone
    python -m newsgrid run resume_ingest s3a://bucket/news/2018 s3a://bucket/out/loaded --state s3a://bucket/ingest
    python -m newsgrid run theme_tone_trend s3a://bucket/run s3a://bucket/out/trend --input stored

Submitted with ``spark-submit -m``-style launchers or plain ``python`` when
PySpark is installed; session settings come from the launcher.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from newsgrid.plans import queries
from newsgrid.plans.pipeline import StoredTables
from newsgrid.plans.tables import DeliveredTables, NewsTables


def jobs() -> dict:
    """Every job of ``newsgrid.plans.queries`` by name."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


# What a data folder may hold: feed tables, delivered text files, or the tables an end-to-end run stored.
INPUTS = {"tables": NewsTables, "text": DeliveredTables, "stored": StoredTables}


def run(spark: SparkSession, job: str, root: str, out: str, fmt: str = "parquet", state: str | None = None,
        kind: str = "tables") -> int:
    """Run ``job`` over the data folder ``root`` and write its result to ``out``; returns rows written.

    ``state`` is the folder a stored or continuous job continues from.
    """
    options = {"state": state} if state else {}
    df = jobs()[job](spark, INPUTS[kind](spark, root), **options)
    df.write.mode("overwrite").format(fmt).save(out)
    return spark.read.format(fmt).load(out).count() if fmt == "parquet" else -1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newsgrid", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run a job and store its result")
    r.add_argument("job")
    r.add_argument("root", help="data folder")
    r.add_argument("out", help="where to write the result")
    r.add_argument("--format", default="parquet")
    r.add_argument("--state", help="folder to continue from, for jobs that store their progress")
    r.add_argument("--input", default="tables", choices=sorted(INPUTS), help="what the data folder holds")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = SparkSession.builder.appName(f"newsgrid-{args.job}").getOrCreate()
    rows = run(spark, args.job, args.root, args.out, args.format, args.state, args.input)
    print(f"{args.job}: wrote {rows} rows to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
