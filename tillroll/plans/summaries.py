"""Complete per-key summaries of invoice lines, as lazy DataFrame plans.

Each function takes a DataFrame of raw lines (a ``line`` column, plus any
other columns such as ``file_name``) or of split records, and returns the
typed result without collecting anything.  Spark runs each as one scan whose
parsing and partial aggregation form a single code-generated stage, one hash
exchange of per-task partial results (one row per key and task, however
skewed the keys), and a final aggregate.

Every line is read once into a cleaned key and a valid price
(``tillroll.operators.keyed``); lines that are not records, or whose key is
blank, fall into a null-key group that is dropped after the aggregation.

Counting and statistics deliberately apply different filters: a *transaction*
is any record with a non-blank key, duplicates, returns and unusable prices
included, while the statistics use only valid prices (parsed, ``>= 0``, not
NaN).  Results are unordered; ``order_by_key`` or a report writer sorts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import INVOICE_NO, record_view
from tillroll.functions.text import strip_controls
from tillroll.operators.aggregates import COUNT_COLUMN
from tillroll.operators.keyed import (
    count_and_stats_present,
    count_present,
    keyed_lines,
    keyed_split_records,
    stats_present,
)
from tillroll.operators.records import export_records, malformed_prices, records_from_columns
from tillroll.operators.replicate import replicate


def transactions_by_key(lines: DataFrame, key: str = "country", quoted: bool = False) -> DataFrame:
    """Records per stripped, non-blank ``key`` field (``country``, ``stock_code`` ...)."""
    return count_present(keyed_lines(lines, key, quoted).select(key), key)


def price_stats_by_key(lines: DataFrame, key: str = "country", quoted: bool = False) -> DataFrame:
    """Min, max and mean valid price per stripped, non-blank ``key`` field."""
    return stats_present(keyed_lines(lines, key, quoted), key)


def transactions_by_country(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Invoice lines per country: ``country, transaction_count``."""
    return transactions_by_key(lines, "country", quoted)


def price_stats_by_country(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Unit-price statistics per country: ``country, min_price, max_price, avg_price``."""
    return price_stats_by_key(lines, "country", quoted)


def scaled_transactions_by_country(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Invoice lines per country over ``factor`` copies of every line.

    The copies come from a generator inside the scan stage and are folded
    into the partial aggregate straight away, so they never cross a shuffle.
    """
    return transactions_by_country(replicate(lines.select("line"), factor))


def transactions_and_price_stats_by_country(lines: DataFrame) -> DataFrame:
    """Count and price statistics per country from one scan and one aggregate.

    The statistics are null for a country without any valid price.
    """
    return count_and_stats_present(keyed_lines(lines, "country"), "country")


def transactions_by_file_and_country(lines: DataFrame) -> DataFrame:
    """Partial counts per ``file_name`` and country; they sum to the country totals."""
    keyed = keyed_lines(lines, "country", keep=("file_name",)).select("file_name", "country")
    return count_present(keyed, ["file_name", "country"])


def cancellations_by_country(lines: DataFrame) -> DataFrame:
    """Per country: all invoice lines and the cancelled ones among them.

    A cancelled line belongs to an invoice whose number, stripped like a key,
    starts with ``C``.  ``cancellation_share`` is their fraction of the
    country's lines.  One scan, one aggregate.
    """
    view = record_view(F.col("line"))
    keyed = keyed_lines(lines.select("line"), "country", keep=("line",))
    flagged = keyed.select(
        "country",
        strip_controls(view.field(INVOICE_NO)).startswith("C").alias("_cancelled"),
    )
    counts = flagged.groupBy("country").agg(
        F.count("country").alias(COUNT_COLUMN),
        F.count(F.when(F.col("_cancelled"), F.lit(1))).alias("cancellation_count"),
    )
    kept = counts.where(F.col(COUNT_COLUMN) > F.lit(0))
    share = F.col("cancellation_count") / F.col(COUNT_COLUMN)
    return kept.select("country", COUNT_COLUMN, "cancellation_count", share.alias("cancellation_share"))


def shifted_lines_by_country(lines: DataFrame) -> DataFrame:
    """Per country of the quote-aware split: lines the plain split keys differently.

    A quoted Description with a comma moves the plain split's country to
    another field.  For every country found by the quote-aware split, this
    counts its records (``line_count``) and those the plain split counts
    under another key or drops (``shifted_count``), which sizes the error of
    the plain reports.  One scan, both splits in the same projection.
    """
    plain = keyed_lines(lines.select("line"), "country", keep=("line",)).withColumnRenamed(
        "country", "_plain"
    )
    both = keyed_lines(plain, "country", quoted=True, keep=("_plain",))
    counts = both.groupBy("country").agg(
        F.count("country").alias("line_count"),
        F.count(F.when(~F.col("_plain").eqNullSafe(F.col("country")), F.lit(1))).alias(
            "shifted_count"
        ),
    )
    return counts.where(F.col("line_count") > F.lit(0))


def malformed_price_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Input rows (all columns kept) that are records with an unreadable price."""
    records = export_records(lines, quoted=quoted)
    return malformed_prices(records).select(*lines.columns)


def malformed_price_counts_by_file(lines: DataFrame) -> DataFrame:
    """Malformed-price lines per ``file_name``, to find files that need repair."""
    bad = malformed_price_lines(lines.select("file_name", "line"))
    return bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed_count"))


def transactions_by_country_records(records: DataFrame) -> DataFrame:
    """Records per country over rows already split into columns."""
    return count_present(keyed_split_records(records).select("country"), "country")


def price_stats_by_country_records(records: DataFrame) -> DataFrame:
    """Price statistics per country over rows already split into columns."""
    return stats_present(keyed_split_records(records), "country")


def malformed_price_records(records: DataFrame) -> DataFrame:
    """Split rows, unchanged, whose price is missing or unreadable; headers skipped."""
    return malformed_prices(records_from_columns(records)).select(*records.columns)


def transactions_by_country_all_sources(
    lines: DataFrame, records: DataFrame, feed_lines: DataFrame
) -> DataFrame:
    """Country counts summed over export lines, split records and feed lines.

    The three sources are reduced to a ``country`` column each and counted in
    one aggregate over their union: every scan task pre-aggregates its own
    rows, so one exchange merges the per-source counts.  Nothing is
    de-duplicated across sources.
    """
    union = (
        keyed_lines(lines).select("country")
        .unionByName(keyed_lines(feed_lines).select("country"))
        .unionByName(keyed_split_records(records).select("country"))
    )
    return count_present(union, "country")
