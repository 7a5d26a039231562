"""DataFrame-to-DataFrame steps: records, filters, aggregates, ordering, replication."""

from tillroll.operators.aggregates import (
    COUNT_COLUMN,
    STAT_COLUMNS,
    count_by_key,
    merge_counts,
    stats_by_key,
)
from tillroll.operators.ordering import order_by_key
from tillroll.operators.records import (
    cast_price,
    clean_key,
    drop_header_rows,
    drop_short_records,
    export_records,
    keep_valid_prices,
    malformed_prices,
    parse_records,
    records_from_columns,
    valid_records,
)
from tillroll.operators.replicate import replicate
from tillroll.operators.validation import (
    ACCEPTED,
    REJECT_REASONS,
    classify_lines,
    reason_column,
    reason_counts,
    rejected_lines,
)

__all__ = [
    "ACCEPTED",
    "COUNT_COLUMN",
    "REJECT_REASONS",
    "STAT_COLUMNS",
    "cast_price",
    "classify_lines",
    "clean_key",
    "count_by_key",
    "drop_header_rows",
    "drop_short_records",
    "export_records",
    "keep_valid_prices",
    "malformed_prices",
    "merge_counts",
    "order_by_key",
    "parse_records",
    "reason_column",
    "reason_counts",
    "records_from_columns",
    "rejected_lines",
    "replicate",
    "stats_by_key",
    "valid_records",
]
