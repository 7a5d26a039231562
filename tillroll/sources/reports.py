"""Tab-separated result reports: writing and reading back.

A report is a folder of text files.  Each line is a key, a tab and a value,
with no header and no quoting.  By default the rows are globally sorted by the
key's UTF-8 bytes: Spark range-partitions the (small, already aggregated)
result and writes one file per range, so reading the part files in name order
gives the sorted report; adaptive execution folds small ranges together, so a
small report is a single file.  With ``num_partitions=n`` the report is hashed
into at most ``n`` files by key, each sorted, every key in exactly one file, as
a job with ``n`` reducers would write it.

A report that is updated while others read it keeps versions beside its folder
(``tillroll.sources.versions``).  The readers here take the newest complete one;
other programs find plain files in the report's folder.

Keys may themselves hold a tab, so readers split each line at its *last* tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.formatting import REPORT_SEPARATOR, price_summary
from tillroll.operators.aggregates import COUNT_COLUMN, STAT_COLUMNS
from tillroll.operators.ordering import order_by_key
from tillroll.sources.text_lines import scan_lines, write_lines
from tillroll.sources.versions import UNMARKED, current_folder, next_version

SUMMARY_COLUMN = "summary"
_LAST_TAB = "(?s)^(.*)\t([^\t]*)$"
_NUMBER = "(-?(?:Infinity|[0-9]+[.][0-9]+))"
_SUMMARY = f"^Min: {_NUMBER}, Max: {_NUMBER}, Avg: {_NUMBER}$"


def format_stats(stats: DataFrame, key: str = "country") -> DataFrame:
    """Statistics rows as ``key, summary`` with ``Min: a, Max: b, Avg: c`` text."""
    min_c, max_c, avg_c = (F.col(c) for c in STAT_COLUMNS)
    return stats.select(F.col(key), price_summary(min_c, max_c, avg_c).alias(SUMMARY_COLUMN))


def report_lines(df: DataFrame, key: str, value: str) -> Column:
    """The ``key<TAB>value`` text of each row."""
    return F.concat_ws(REPORT_SEPARATOR, F.col(key), F.col(value).cast("string"))


def write_report(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    mode: str = "errorifexists",
    num_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``key<TAB>value`` lines sorted by key.

    ``mode`` is a Spark save mode: ``errorifexists`` fails before writing
    anything when ``path`` exists, ``overwrite`` replaces an earlier report.
    ``num_partitions`` spreads keys over at most that many files by hash.
    """
    if num_partitions is None:
        ordered = order_by_key(df, key)
    else:
        ordered = df.repartition(num_partitions, F.col(key)).sortWithinPartitions(F.col(key).asc())
    write_lines(ordered.select(report_lines(ordered, key, value).alias("line")), path, mode=mode, options=options)


def replace_report(df: DataFrame, path: str, key: str, value: str) -> None:
    """Replace the report at ``path``, which this module's readers find complete at any time."""
    spark = df.sparkSession
    version = next_version(spark, path)
    write_report(df, version, key, value, mode="overwrite")
    write_report(_rows_in(spark, version), path, "key", "value", mode="overwrite", options=UNMARKED)


def _rows_in(spark: SparkSession, folder: str) -> DataFrame:
    lines = scan_lines(spark, folder).where(F.col("line") != F.lit(""))
    return lines.select(
        F.regexp_extract("line", _LAST_TAB, 1).alias("key"),
        F.regexp_extract("line", _LAST_TAB, 2).alias("value"),
    )


def _report_rows(spark: SparkSession, path: str) -> DataFrame:
    return _rows_in(spark, current_folder(spark, path))


def read_report(
    spark: SparkSession, path: str, key: str = "key", value: str = "value"
) -> DataFrame:
    """Any report as text rows: ``key`` before the last tab, ``value`` after it."""
    rows = _report_rows(spark, path)
    return rows.select(F.col("key").alias(key), F.col("value").alias(value))


def read_count_report(
    spark: SparkSession, path: str, key: str = "country", value: str = COUNT_COLUMN
) -> DataFrame:
    """A count report as ``key, count`` rows: text before the last tab, number after."""
    rows = _report_rows(spark, path)
    return rows.select(F.col("key").alias(key), F.col("value").try_cast("bigint").alias(value))


def read_stats_report(spark: SparkSession, path: str, key: str = "country") -> DataFrame:
    """A price statistics report as ``key`` and the three printed numbers as doubles.

    ``Infinity`` reads as infinity; ``-0.00`` reads as a plain zero.
    """
    rows = _report_rows(spark, path)
    return rows.select(
        F.col("key").alias(key),
        *[
            (F.regexp_extract("value", _SUMMARY, i + 1).try_cast("double") + F.lit(0.0)).alias(name)
            for i, name in enumerate(STAT_COLUMNS)
        ],
    )
