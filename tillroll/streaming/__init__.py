"""Streaming versions of the summaries over a feed of arriving lines."""

from tillroll.streaming.feed import (
    FEED_COLUMNS,
    feed_country_counts,
    feed_daily_sales,
    feed_malformed_lines,
    feed_price_stats,
    feed_rejected_lines,
    read_feed,
    start_append,
    start_count_report,
    start_land_lines,
    start_result_table,
)

__all__ = [
    "FEED_COLUMNS",
    "feed_country_counts",
    "feed_daily_sales",
    "feed_malformed_lines",
    "feed_price_stats",
    "feed_rejected_lines",
    "read_feed",
    "start_append",
    "start_count_report",
    "start_land_lines",
    "start_result_table",
]
