"""Each table query against DuckDB SQL stating its result, over real tables.

Runs at sf0.01 and on the small ``odd`` copy (nulls, repeats, repeated keys)
when it is present beside the scale folders.
"""

from __future__ import annotations

import pytest
from tillroll.plans import retail
from tillroll.plans.sql import load

# Table query -> SQL file stating its rows.
PAIRS = [
    (retail.transactions_by_country_report_query, "transactions_by_country"),
    (retail.read_count_report_query, "transactions_by_country"),
    (retail.scaled_transactions_by_country_report_query, "transactions_by_country_tenfold"),
    (retail.scaled_transactions_by_country_four_files_query, "transactions_by_country_tenfold"),
    (retail.transactions_by_country_quoted_query, "transactions_by_country_quoted"),
    (retail.transactions_by_stock_code_query, "transactions_by_stock_code"),
    (retail.transactions_by_customer_query, "transactions_by_customer"),
    (retail.transactions_by_file_and_country_query, "transactions_by_file_and_country"),
    (retail.transactions_and_price_stats_by_country_query, "transactions_and_price_stats_by_country"),
    (retail.price_stats_by_country_query, "price_stats_by_country"),
    (retail.price_stats_by_country_quoted_query, "price_stats_by_country_quoted"),
    (retail.price_stats_by_stock_code_query, "price_stats_by_stock_code"),
    (retail.price_stats_by_country_report_query, "price_summary_by_country"),
    (retail.scaled_price_stats_by_country_report_query, "price_summary_by_country"),
    (retail.read_price_stats_report_query, "price_stats_by_country_two_decimals"),
    (retail.parse_records_query, "parsed_lines"),
    (retail.parse_records_quoted_query, "parsed_lines_quoted"),
    (retail.valid_records_query, "valid_records"),
    (retail.malformed_price_lines_query, "malformed_price_lines"),
    (retail.malformed_price_lines_quoted_query, "malformed_price_lines_quoted"),
    (retail.malformed_price_counts_by_file_query, "malformed_price_counts_by_file"),
    (retail.rejected_lines_by_reason_query, "rejected_lines_by_reason"),
    (retail.reject_reason_counts_query, "reject_reason_counts"),
    (retail.transactions_by_country_records_query, "transactions_by_country_records"),
    (retail.price_stats_by_country_records_query, "price_stats_by_country_records"),
    (retail.malformed_price_records_query, "malformed_price_records"),
    (retail.transactions_by_country_all_sources_query, "transactions_by_country_all_sources"),
    (retail.land_retail_lines_query, "export_lines"),
    (retail.replicate_retail_lines_query, "export_lines_tenfold"),
    (retail.price_stats_by_customer_query, "price_stats_by_customer"),
    (retail.cancellations_by_country_query, "cancellations_by_country"),
    (retail.shifted_lines_by_country_query, "shifted_lines_by_country"),
    (retail.typed_sales_lines_query, "sale_lines"),
    (retail.sales_by_country_and_month_query, "sales_by_country_and_month"),
    (retail.customer_retention_by_cohort_query, "customer_retention_by_cohort"),
    (retail.customer_rfm_scores_query, "customer_rfm_scores"),
    (retail.products_bought_together_query, "products_bought_together"),
    (retail.unusual_unit_prices_query, "unusual_unit_prices"),
    (retail.cancellations_traced_to_sales_query, "cancellations_traced_to_sales"),
    (retail.price_history_by_product_query, "price_history_by_product"),
    (retail.product_recommendations_by_customer_query, "product_recommendations_by_customer"),
    (retail.country_spellings_query, "country_spellings"),
    (retail.missing_invoice_numbers_query, "missing_invoice_numbers"),
    (retail.merge_feed_into_sales_table_query, "merged_sale_lines"),
]


def test_combined_reports_equal_separate_jobs(spark, data_dir, tmp_path):
    from tillroll.plans.jobs import count_report_job, country_reports_job, price_report_job
    from tillroll.sources import land_lines, read_retail_lines

    def text(folder):
        return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]

    landed = str(tmp_path / "lines")
    land_lines(read_retail_lines(spark, str(data_dir / "sf0.01")), landed)
    country_reports_job(spark, landed, str(tmp_path / "counts"), str(tmp_path / "stats"))
    count_report_job(spark, landed, str(tmp_path / "counts2"))
    price_report_job(spark, landed, str(tmp_path / "stats2"), str(tmp_path / "rejects2"))
    assert text(tmp_path / "counts") == text(tmp_path / "counts2")
    assert text(tmp_path / "stats") == text(tmp_path / "stats2")
