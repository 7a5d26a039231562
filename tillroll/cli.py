"""Command line for the folder-in, folder-out jobs.

Run with ``python -m tillroll.cli`` (or ``python -m tillroll``), e.g.::

    python -m tillroll.cli count-by-country  IN_DIR OUT_DIR
    python -m tillroll.cli price-stats       IN_DIR OUT_DIR REJECTS_DIR
    python -m tillroll.cli country-reports   IN_DIR COUNTS_DIR STATS_DIR
    python -m tillroll.cli land              SRC_DIR DEST_DIR
    python -m tillroll.cli replicate         SRC_DIR DEST_DIR --factor 10
    python -m tillroll.cli scaled-count      IN_DIR SCALED_DIR OUT_DIR --files 4
    python -m tillroll.cli merge-counts      REPORT_DIR NEW_DIR [NEW_DIR ...]

The exit status is 0 on success, 1 when the job fails (for example when the
price report's output folder already exists) and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillroll.plans.jobs import (
    count_report_job,
    country_reports_job,
    merge_count_report_job,
    price_report_job,
    scaled_count_job,
)
from tillroll.session import configure
from tillroll.sources.text_lines import land_lines, replicate_lines, scan_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n\n")[0])
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web UI (off for unattended runs)"
    )
    sub = parser.add_subparsers(dest="command", required=True)

    count = sub.add_parser("count-by-country", help="invoice lines per country report")
    count.add_argument("input")
    count.add_argument("output")
    count.add_argument("--key", default="country", choices=["country", "stock_code", "customer_id"])
    count.add_argument("--files", type=int, default=None, help="spread the report over N files")
    count.add_argument("--quoted", action="store_true", help="read fields as quoted CSV")

    stats = sub.add_parser("price-stats", help="unit-price statistics report and rejects")
    stats.add_argument("input")
    stats.add_argument("output")
    stats.add_argument("rejects")
    stats.add_argument("--quoted", action="store_true", help="read fields as quoted CSV")

    both = sub.add_parser("country-reports", help="count and price reports from one scan")
    both.add_argument("input")
    both.add_argument("counts")
    both.add_argument("stats")
    both.add_argument("--quoted", action="store_true", help="read fields as quoted CSV")

    land = sub.add_parser("land", help="land raw lines as a text dataset, replacing it")
    land.add_argument("source")
    land.add_argument("dest")

    rep = sub.add_parser("replicate", help="write every line FACTOR times")
    rep.add_argument("source")
    rep.add_argument("dest")
    rep.add_argument("--factor", type=int, default=10)

    scaled = sub.add_parser("scaled-count", help="replicate, then count per country")
    scaled.add_argument("input")
    scaled.add_argument("scaled")
    scaled.add_argument("output")
    scaled.add_argument("--factor", type=int, default=10)
    scaled.add_argument("--files", type=int, default=None)

    merge = sub.add_parser("merge-counts", help="add new files' counts to a count report")
    merge.add_argument("report")
    merge.add_argument("new", nargs="*")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.command == "count-by-country":
        count_report_job(
            spark, args.input, args.output, key=args.key, quoted=args.quoted, num_partitions=args.files
        )
    elif args.command == "price-stats":
        price_report_job(spark, args.input, args.output, args.rejects, quoted=args.quoted)
    elif args.command == "country-reports":
        country_reports_job(spark, args.input, args.counts, args.stats, quoted=args.quoted)
    elif args.command == "land":
        land_lines(scan_lines(spark, args.source), args.dest, sources=[args.source])
    elif args.command == "replicate":
        replicate_lines(scan_lines(spark, args.source), args.dest, args.factor, sources=[args.source])
    elif args.command == "scaled-count":
        scaled_count_job(
            spark, args.input, args.scaled, args.output, args.factor, num_partitions=args.files
        )
    elif args.command == "merge-counts":
        merge_count_report_job(spark, args.report, list(args.new))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = configure(SparkSession.builder.appName(f"tillroll {args.command}"))
    builder = builder.config("spark.ui.enabled", "true" if args.spark_ui else "false")
    spark = builder.getOrCreate()
    try:
        run(args, spark)
    except Exception as exc:
        print(f"tillroll {args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
