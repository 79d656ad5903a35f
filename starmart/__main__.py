"""Command line: ``python -m starmart build ...``, ``run JOB ...`` or ``list``.

On a cluster, submit ``starmart/__main__.py`` with ``spark-submit`` (the package
shipped with ``--py-files``); the session comes from
``SparkSession.builder.getOrCreate()``, so the cluster's settings apply.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession

# Holds the warehouse password, which is never taken from the command line.
PASSWORD_VARIABLE = "STARMART_WAREHOUSE_PASSWORD"


def _dataset_file(text: str) -> tuple[str, str]:
    dataset, sep, name = text.partition("=")
    if not (dataset and sep and name):
        raise argparse.ArgumentTypeError(f"{text!r} is not DATASET=FILE")
    return dataset, name


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the build that the command line describes; returns the rows written per table."""
    from starmart.plans.build import BuildOptions, build_star
    from starmart.sources.jdbc import JdbcTarget
    from starmart.sources.tables import EXPORT_SCHEMAS, RAW_TABLES
    from starmart.sources.zones import Zones

    files = {t: f"{t}.csv" for t in (*RAW_TABLES, *(args.extra or ()))} | dict(args.file or ())
    warehouse = args.warehouse_url and JdbcTarget(
        args.warehouse_url, args.warehouse_driver, args.warehouse_user, os.environ.get(PASSWORD_VARIABLE))
    options = BuildOptions(files=files if args.file or args.extra else None, deduplicate=args.deduplicate,
                           schemas=EXPORT_SCHEMAS if args.declared_schemas else {})
    return build_star(spark, args.source, Zones(args.raw, args.silver, args.gold), warehouse or None, options)


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="land CSV exports and build the silver and gold zones")
    b.add_argument("--source", required=True, help="folder of CSV exports, named <dataset>.csv unless --file says otherwise")
    b.add_argument("--file", action="append", type=_dataset_file, metavar="DATASET=FILE",
                   help="file of one dataset (repeatable); payments and order_reviews add their tables")
    b.add_argument("--extra", action="append", choices=["payments", "order_reviews"],
                   help="also build this table, from <dataset>.csv (repeatable)")
    b.add_argument("--warehouse-url", help="JDBC address that also receives the gold tables; "
                                           f"the password is read from {PASSWORD_VARIABLE}")
    b.add_argument("--warehouse-driver")
    b.add_argument("--warehouse-user")
    b.add_argument("--raw", required=True)
    b.add_argument("--silver", required=True)
    b.add_argument("--gold", required=True)
    b.add_argument("--declared-schemas", action="store_true", help="read with declared types, no inference pass")
    b.add_argument("--deduplicate", action="store_true", help="drop rows repeated in every column")
    r = sub.add_parser("run", help="run one job over raw Parquet exports and write its result")
    r.add_argument("job")
    r.add_argument("--root", required=True, help="folder of <dataset>.parquet exports")
    r.add_argument("--out", required=True, help="Parquet folder for the result (replaced)")
    sub.add_parser("list", help="list the jobs")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = arguments()
    args = parser.parse_args(argv)

    from starmart.catalog import jobs

    if args.command == "list":
        print("\n".join(jobs()))
        return 0
    spark = SparkSession.builder.appName(f"starmart-{args.command}").getOrCreate()
    if args.command == "build":
        build(spark, args).show(truncate=False)
        return 0
    table = jobs().get(args.job)
    if table is None:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    table(spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
