"""Batch jobs over text folders: read lines, summarize, write reports.

These are the folder-in, folder-out jobs that a scheduler or the command line
(``python -m tillroll.cli``) runs.  Each reads its input lines with an explicit
one-column text schema and writes plain-text reports; none collects data to
the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import COUNT_COLUMN, merge_counts
from tillroll.operators.keyed import count_and_stats_present, keyed_lines, stats_present
from tillroll.plans.summaries import malformed_price_lines, transactions_by_key
from tillroll.session import work_folder
from tillroll.sources.reports import (
    SUMMARY_COLUMN,
    format_stats,
    read_count_report,
    replace_report,
    write_report,
)
from tillroll.sources.text_lines import path_exists, refuse_overlap, replicate_lines, scan_lines, write_lines


def count_report_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    key: str = "country",
    quoted: bool = False,
    mode: str = "overwrite",
    num_partitions: int | None = None,
) -> None:
    """Count invoice lines per key and write the sorted ``key<TAB>count`` report.

    Short, header and blank-key records are dropped; everything else counts.
    By default an earlier report at ``output_path`` is replaced; an output that
    overlaps an input is refused.
    """
    refuse_overlap(output_path, input_path)
    counts = transactions_by_key(scan_lines(spark, input_path), key, quoted)
    write_report(counts, output_path, key, COUNT_COLUMN, mode=mode, num_partitions=num_partitions)


def price_report_job(
    spark: SparkSession,
    input_path: str | list[str],
    output_path: str,
    rejects_path: str,
    key: str = "country",
    quoted: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write the formatted price statistics report and the malformed-price lines.

    The report holds ``key<TAB>Min: a, Max: b, Avg: c`` per key with a valid
    price, sorted by key.  ``rejects_path`` receives the raw text of every
    record (width and header tests passed) whose price does not parse, blank
    keys included.  With the default mode nothing is written when either
    output already exists; outputs that overlap an input or each other are
    refused.

    The report and the rejects are two scans of the input: an aggregate and a
    filter, neither of which keeps lines in memory.
    """
    refuse_overlap(output_path, input_path)
    refuse_overlap(rejects_path, input_path)
    refuse_overlap(rejects_path, output_path)
    for path in (output_path, rejects_path):
        if mode in ("error", "errorifexists") and path_exists(spark, path):
            raise AnalysisException(f"output already exists: {path}")
    lines = scan_lines(spark, input_path)
    stats = format_stats(stats_present(keyed_lines(lines, key, quoted), key), key)
    write_report(stats, output_path, key, SUMMARY_COLUMN, mode=mode)
    write_lines(malformed_price_lines(lines, quoted), rejects_path, mode=mode)


def country_reports_job(
    spark: SparkSession,
    input_path: str | list[str],
    counts_path: str,
    stats_path: str,
    quoted: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write the count report and the price statistics report from one scan.

    Both reports come from one aggregate (count, min, max, mean per country),
    which is written once as a small Parquet table in a work folder under the
    checkpoint directory; the two reports are then written from that table,
    so the input lines are read only once.
    """
    refuse_overlap(counts_path, input_path)
    refuse_overlap(stats_path, input_path)
    lines = scan_lines(spark, input_path)
    combined = count_and_stats_present(keyed_lines(lines, "country", quoted), "country")
    staging = work_folder(spark, "country-summary")
    combined.write.parquet(staging)
    staged = spark.read.parquet(staging)
    write_report(staged, counts_path, "country", COUNT_COLUMN, mode=mode)
    priced = staged.where(F.col("min_price").isNotNull())
    write_report(format_stats(priced), stats_path, "country", SUMMARY_COLUMN, mode=mode)


def scaled_count_job(
    spark: SparkSession,
    input_path: str,
    scaled_path: str,
    output_path: str,
    factor: int = 10,
    num_partitions: int | None = None,
) -> None:
    """Write the input ``factor`` times to ``scaled_path``, then count it.

    The count report replaces any earlier one; with ``num_partitions`` it is
    split over at most that many sorted files.
    """
    replicate_lines(scan_lines(spark, input_path), scaled_path, factor, sources=[input_path])
    count_report_job(spark, scaled_path, output_path, num_partitions=num_partitions)


def scaled_price_report_job(
    spark: SparkSession,
    input_path: str,
    scaled_path: str,
    output_path: str,
    rejects_path: str,
    factor: int = 10,
) -> None:
    """Write the input ``factor`` times to ``scaled_path``, then run the price report."""
    replicate_lines(scan_lines(spark, input_path), scaled_path, factor, sources=[input_path])
    price_report_job(spark, scaled_path, output_path, rejects_path)


def merge_count_report_job(
    spark: SparkSession, report_path: str, new_input_paths: list[str], key: str = "country"
) -> None:
    """Add the counts of newly landed files to an existing count report.

    Only the new files are read.  Per key the earlier and the new count are
    summed; a key on one side keeps its count.  The merged report is complete
    as a version before it replaces the earlier one, so ``read_count_report``
    finds one or the other whenever the job stops.  With no new files the report
    is left as it is.
    """
    if not new_input_paths:
        return
    refuse_overlap(report_path, new_input_paths)
    earlier = read_count_report(spark, report_path, key)
    new = transactions_by_key(scan_lines(spark, new_input_paths), key)
    replace_report(merge_counts(earlier.unionByName(new), key), report_path, key, COUNT_COLUMN)
