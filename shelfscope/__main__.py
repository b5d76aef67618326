"""Command line for the pipeline steps, for ``spark-submit`` or ``python -m shelfscope``.

Examples::

    spark-submit --py-files shelfscope.zip shelfscope/__main__.py land-files \\
        --source hdfs:///landing/ --raw hdfs:///catalog/raw --stage hdfs:///catalog/_stage
    python -m shelfscope split --raw /catalog/raw --store /catalog/categories \\
        --category "Game Hardware" --category "Golf Equipment"
    python -m shelfscope reports --store /catalog/categories --reports /catalog/reports \\
        --stage /catalog/_staged --all

The session is the one ``spark-submit`` sets up (or a default one).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfscope.plans import landing, publish
from shelfscope.schema import DEFAULT_CATEGORIES
from shelfscope.sources.stores import read_extract_store, read_raw_layer


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfscope", description=__doc__.splitlines()[0])
    steps = parser.add_subparsers(dest="step", required=True)

    files = steps.add_parser("land-files", help="land listing CSV files into the raw layer, replacing it")
    files.add_argument("--source", required=True, help="CSV files (a folder or a glob)")
    files.add_argument("--raw", required=True, help="raw layer folder")
    files.add_argument("--stage", required=True, help="staging folder for the checked read")

    lines = steps.add_parser("land-lines", help="land CSV files held as a Parquet table of lines")
    lines.add_argument("--lines", required=True, help="Parquet table (file_id, line_no, line)")
    lines.add_argument("--raw", required=True)
    lines.add_argument("--rejects", required=True, help="where rejected files are listed")
    lines.add_argument("--multiline", action="store_true", help="quoted fields may span lines")

    split = steps.add_parser("split", help="clean the raw layer into the extract store")
    split.add_argument("--raw", required=True)
    split.add_argument("--store", required=True)
    split.add_argument("--category", action="append", help="category to replace (repeatable)")
    split.add_argument("--all", action="store_true", help="rebuild the store from every category")

    reports = steps.add_parser("reports", help="build and publish the three reports per category")
    reports.add_argument("--store", required=True)
    reports.add_argument("--reports", required=True)
    reports.add_argument("--stage", required=True)
    reports.add_argument("--category", action="append")
    reports.add_argument("--all", action="store_true", help="every category in the store")

    refresh = steps.add_parser("refresh", help="landed lines to published reports in one run")
    refresh.add_argument("--lines", required=True)
    refresh.add_argument("--root", required=True, help="folder for raw layer, store and reports")
    refresh.add_argument("--category", action="append")
    refresh.add_argument("--multiline", action="store_true")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    categories = args.category if getattr(args, "category", None) else list(DEFAULT_CATEGORIES)
    if args.step == "land-files":
        landing.land_csv_files(spark, args.source, args.raw, args.stage)
    elif args.step == "land-lines":
        landing.replace_snapshot(spark, spark.read.parquet(args.lines), args.raw, args.rejects, args.multiline)
    elif args.step == "split":
        raw = read_raw_layer(spark, args.raw).drop("file_id")
        if args.all:
            publish.split_every_category(spark, raw, args.store)
        else:
            publish.split_categories(spark, raw, args.store, categories)
    elif args.step == "reports":
        store = read_extract_store(spark, args.store)
        if args.all:
            publish.category_reports_all(spark, store, args.reports, args.stage)
        else:
            publish.category_reports(spark, store, args.reports, args.stage, categories)
    elif args.step == "refresh":
        publish.full_refresh(spark, spark.read.parquet(args.lines), args.root, categories, args.multiline)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfscope-{args.step}").getOrCreate()
    run(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
