"""Column expressions: field splitting, trimming, price parsing and formatting."""

from tillroll.functions.fields import (
    FIELD_NAMES,
    HEADER_NAMES,
    RECORD_WIDTH,
    field,
    field_count,
    record_view,
    split_fields,
    split_fields_quoted,
)
from tillroll.functions.formatting import REPORT_SEPARATOR, price_summary
from tillroll.functions.numbers import (
    JAVA_DOUBLE_PATTERN,
    is_valid_price,
    java_double,
    parse_price,
    parse_price_checked,
)
from tillroll.functions.text import (
    CONTROL_AND_SPACE,
    strip_controls,
    strip_controls_checked,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "FIELD_NAMES",
    "HEADER_NAMES",
    "JAVA_DOUBLE_PATTERN",
    "RECORD_WIDTH",
    "REPORT_SEPARATOR",
    "field",
    "field_count",
    "record_view",
    "is_valid_price",
    "java_double",
    "parse_price",
    "parse_price_checked",
    "price_summary",
    "split_fields",
    "split_fields_quoted",
    "strip_controls",
    "strip_controls_checked",
]
