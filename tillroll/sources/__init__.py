"""Sources and sinks: Parquet tables, text line datasets and text reports."""

from tillroll.sources.reports import (
    format_stats,
    read_count_report,
    read_report,
    read_stats_report,
    replace_report,
    write_report,
)
from tillroll.sources.tables import (
    FEED_SCHEMA,
    LINES_SCHEMA,
    RECORDS_SCHEMA,
    RETAIL_FEED,
    RETAIL_LINES,
    RETAIL_RECORDS,
    read_retail_feed,
    read_retail_lines,
    read_retail_records,
    read_table,
    table_path,
)
from tillroll.sources.text_lines import (
    LINE_SCHEMA,
    ingest_lines,
    is_same_or_inside,
    land_lines,
    refuse_overlap,
    replicate_lines,
    scan_lines,
    write_lines,
)
from tillroll.sources.versions import read_result_table, replace_table

__all__ = [
    "FEED_SCHEMA",
    "LINES_SCHEMA",
    "LINE_SCHEMA",
    "RECORDS_SCHEMA",
    "RETAIL_FEED",
    "RETAIL_LINES",
    "RETAIL_RECORDS",
    "format_stats",
    "ingest_lines",
    "is_same_or_inside",
    "land_lines",
    "read_count_report",
    "read_retail_feed",
    "read_retail_lines",
    "read_report",
    "read_result_table",
    "read_retail_records",
    "read_stats_report",
    "read_table",
    "refuse_overlap",
    "replace_report",
    "replace_table",
    "replicate_lines",
    "scan_lines",
    "table_path",
    "write_lines",
    "write_report",
]
