"""Queries over a folder of retail tables, one function per published query.

Every function takes a session and the folder holding ``retail_lines``,
``retail_records`` and ``retail_feed`` as Parquet, and returns a lazy
DataFrame over the whole tables.  The report queries run the real
folder-in, folder-out job: the export lines are landed as text in a fresh
work folder under the checkpoint directory, the job writes its report there,
and the returned DataFrame reads the report back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import FIELD_NAMES
from tillroll.operators.records import parse_records, valid_records
from tillroll.operators.sales import SALE_COLUMNS, sale_lines
from tillroll.operators.validation import reason_counts, rejected_lines
from tillroll.plans import products, reconciliation, sales, summaries
from tillroll.plans.jobs import (
    count_report_job,
    price_report_job,
)
from tillroll.session import work_folder
from tillroll.sources.reports import read_count_report, read_report, read_stats_report
from tillroll.sources.tables import (
    RETAIL_LINES,
    read_retail_feed,
    read_retail_lines,
    read_retail_records,
    table_path,
)
from tillroll.sources.text_lines import land_lines, replicate_lines, scan_lines

PARSED_COLUMNS = ("line_id", *FIELD_NAMES, "field_count", "line")


def _landed_lines(spark: SparkSession, tables_dir: str) -> str:
    """Land ``retail_lines`` as a text dataset and return its folder."""
    dest = work_folder(spark, "landed-lines")
    land_lines(read_retail_lines(spark, tables_dir), dest, sources=[tables_dir])
    return dest


# Parsing and validation


def parse_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line split at every comma into the eight fields and a count."""
    lines = read_retail_lines(spark, tables_dir).select("line_id", "line")
    return parse_records(lines).select(*PARSED_COLUMNS)


def parse_records_quoted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line split as quoted CSV."""
    lines = read_retail_lines(spark, tables_dir).select("line_id", "line")
    return parse_records(lines, quoted=True).select(*PARSED_COLUMNS)


def valid_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable records with cleaned country and typed valid price."""
    lines = read_retail_lines(spark, tables_dir).select("line_id", "line")
    return valid_records(lines).select("line_id", *FIELD_NAMES, "price")


def malformed_price_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that are records but whose unit price does not parse (reject table)."""
    lines = read_retail_lines(spark, tables_dir).select("line_id", "line")
    return summaries.malformed_price_lines(lines)


def malformed_price_lines_quoted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject table under the quote-aware split."""
    lines = read_retail_lines(spark, tables_dir).select("line_id", "line")
    return summaries.malformed_price_lines(lines, quoted=True)


def malformed_price_counts_by_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed-price lines per export file, to find files that need repair."""
    return summaries.malformed_price_counts_by_file(read_retail_lines(spark, tables_dir))


def rejected_lines_by_reason_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table: every line giving no price, with its first failed test.

    The rows are written to a quarantine folder (Parquet) under the checkpoint
    directory and read back from there.
    """
    lines = read_retail_lines(spark, tables_dir)
    quarantine = work_folder(spark, "quarantine")
    rejected_lines(lines).write.parquet(quarantine)
    columns = ("line_id", "file_name", "line_no", "line", "reason")
    return spark.read.parquet(quarantine).select(*columns)


def reject_reason_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first failed test, ``accepted`` included; sums to the line count."""
    return reason_counts(read_retail_lines(spark, tables_dir))


# Summaries over export lines


def price_stats_by_country_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and mean valid unit price per country, as numbers."""
    return summaries.price_stats_by_country(read_retail_lines(spark, tables_dir))


def price_stats_by_country_quoted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per country under the quote-aware split."""
    return summaries.price_stats_by_country(read_retail_lines(spark, tables_dir), quoted=True)


def transactions_by_country_quoted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per country under the quote-aware split."""
    return summaries.transactions_by_country(read_retail_lines(spark, tables_dir), quoted=True)


def transactions_and_price_stats_by_country_query(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Count and price statistics per country from one scan.

    The statistics are null for a country without a valid price.
    """
    return summaries.transactions_and_price_stats_by_country(read_retail_lines(spark, tables_dir))


def transactions_by_file_and_country_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per export file and country: partial counts of the country totals."""
    return summaries.transactions_by_file_and_country(read_retail_lines(spark, tables_dir))


def transactions_by_stock_code_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per stock code."""
    return summaries.transactions_by_key(read_retail_lines(spark, tables_dir), "stock_code")


def price_stats_by_stock_code_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per stock code."""
    return summaries.price_stats_by_key(read_retail_lines(spark, tables_dir), "stock_code")


def transactions_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per customer; lines without a customer are left out."""
    return summaries.transactions_by_key(read_retail_lines(spark, tables_dir), "customer_id")


def price_stats_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per customer."""
    return summaries.price_stats_by_key(read_retail_lines(spark, tables_dir), "customer_id")


def cancellations_by_country_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines, cancelled lines and their share per country."""
    return summaries.cancellations_by_country(read_retail_lines(spark, tables_dir))


def shifted_lines_by_country_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country of the quote-aware split, lines the plain split keys differently."""
    return summaries.shifted_lines_by_country(read_retail_lines(spark, tables_dir))


# Typed sale lines and their analyses


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_lines(read_retail_lines(spark, tables_dir))


def typed_sales_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sale lines by invoice month and the unusable ones apart; read the sales back."""
    table = work_folder(spark, "sales")
    sales.write_sales_table(read_retail_lines(spark, tables_dir), table, table + "-quarantine")
    return sales.read_sales_table(spark, table).select("line_id", *SALE_COLUMNS)


def sales_by_country_and_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money, invoices and customers per country and month, with totals over each and both."""
    return sales.sales_by_country_and_month(_sales(spark, tables_dir))


def customer_retention_by_cohort_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase month who still buy in later months."""
    return sales.customer_retention_by_cohort(_sales(spark, tables_dir))


def customer_rfm_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of every customer."""
    return sales.customer_rfm_scores(spark, _sales(spark, tables_dir))


def products_bought_together_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products on at least one in a thousand invoices, for cross-selling."""
    return sales.products_bought_together(spark, _sales(spark, tables_dir))


def unusual_unit_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines priced far from their product's usual price."""
    return sales.unusual_unit_prices(spark, _sales(spark, tables_dir))


def cancellations_traced_to_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale that each cancelled line most likely reverses."""
    return sales.cancellations_traced_to_sales(spark, _sales(spark, tables_dir))


def price_history_by_product_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's price as dated periods."""
    return products.price_history_by_product(_sales(spark, tables_dir))


def product_recommendations_by_customer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten products for every customer that they never bought."""
    return products.product_recommendations_by_customer(spark, _sales(spark, tables_dir))


def stock_levels_by_product_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly stock levels, tested on the latest eight weeks; costs and advice are written beside them."""
    return products.stock_levels_by_product(spark, _sales(spark, tables_dir), work_folder(spark, "stock-levels")).tested


MERGE_RUNS = 3


def merge_feed_into_sales_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales of the export lines with those of the feed, merged in several runs in feed order."""
    folder = work_folder(spark, "merged-sales")
    sales.write_sales_table(read_retail_lines(spark, tables_dir), f"{folder}/exported", f"{folder}/exported-quarantine")
    merged = f"{folder}/merged"
    sales.start_merged_sales(spark, f"{folder}/exported", merged)
    feed = read_retail_feed(spark, tables_dir).select("feed_offset", "line")
    low, high = feed.agg(F.min("feed_offset"), F.max("feed_offset")).first()
    if low is not None:
        width = (high - low) // MERGE_RUNS + 1
        for start in range(low, high + 1, width):
            stretch = feed.where((F.col("feed_offset") >= start) & (F.col("feed_offset") < start + width))
            sales.merge_feed_lines(spark, stretch, merged, f"{folder}/feed-quarantine")
    return sales.read_merged_sales(spark, merged).drop("invoice_month")


# Summaries over split records and over all sources


def _sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_retail_lines(spark, tables_dir), read_retail_records(spark, tables_dir), read_retail_feed(spark, tables_dir)


def country_spellings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a country, with its standard name."""
    return reconciliation.country_spellings(*_sources(spark, tables_dir))


def missing_invoice_numbers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the invoice numbering over all sources."""
    return reconciliation.missing_invoice_numbers(spark, *_sources(spark, tables_dir))


def transactions_by_country_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per country over the split records."""
    return summaries.transactions_by_country_records(read_retail_records(spark, tables_dir))


def price_stats_by_country_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per country over the split records."""
    return summaries.price_stats_by_country_records(read_retail_records(spark, tables_dir))


def malformed_price_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split records, unchanged, whose unit price is missing or does not parse."""
    return summaries.malformed_price_records(read_retail_records(spark, tables_dir))


def transactions_by_country_all_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines per country summed over export lines, split records and the feed."""
    return summaries.transactions_by_country_all_sources(
        read_retail_lines(spark, tables_dir),
        read_retail_records(spark, tables_dir),
        read_retail_feed(spark, tables_dir),
    )


# Text datasets and written reports


def land_retail_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the export lines as text and read the landed folder back."""
    return scan_lines(spark, _landed_lines(spark, tables_dir))


def _tenfold_lines(spark: SparkSession, tables_dir: str) -> str:
    """Land every line of ``retail_lines`` ten times and return the folder."""
    dest = work_folder(spark, "tenfold-lines")
    lines = read_retail_lines(spark, tables_dir)
    replicate_lines(lines, dest, 10, sources=[table_path(tables_dir, RETAIL_LINES)])
    return dest


def replicate_retail_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every export line ten times to its own folder and read it back."""
    return scan_lines(spark, _tenfold_lines(spark, tables_dir))


def transactions_by_country_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the count report job on the landed lines and read the report back."""
    report = work_folder(spark, "count-report")
    count_report_job(spark, _landed_lines(spark, tables_dir), report)
    return read_count_report(spark, report)


def read_count_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a count report spread over several files, then read it back typed."""
    report = work_folder(spark, "count-report")
    count_report_job(spark, _landed_lines(spark, tables_dir), report, num_partitions=3)
    return read_count_report(spark, report)


def price_stats_by_country_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price report job and read the formatted report back."""
    report = work_folder(spark, "price-report")
    price_report_job(spark, _landed_lines(spark, tables_dir), report, report + "-rejects")
    return read_report(spark, report, "country", "summary")


def read_price_stats_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price report job and read the report back as typed numbers."""
    report = work_folder(spark, "price-report")
    price_report_job(spark, _landed_lines(spark, tables_dir), report, report + "-rejects")
    return read_stats_report(spark, report)


def scaled_transactions_by_country_report_query(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Count the tenfold copy of the landed lines and read the report back."""
    report = work_folder(spark, "scaled-count-report")
    count_report_job(spark, _tenfold_lines(spark, tables_dir), report)
    return read_count_report(spark, report)


def scaled_transactions_by_country_four_files_query(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """The tenfold count written as at most four sorted files, read back."""
    report = work_folder(spark, "scaled-count-report")
    count_report_job(spark, _tenfold_lines(spark, tables_dir), report, num_partitions=4)
    return read_count_report(spark, report)


def scaled_price_stats_by_country_report_query(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """The formatted price report over the tenfold copy, read back."""
    report = work_folder(spark, "scaled-price-report")
    price_report_job(spark, _tenfold_lines(spark, tables_dir), report, report + "-rejects")
    return read_report(spark, report, "country", "summary")
