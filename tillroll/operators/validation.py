"""Why a line contributes no price: one reason per line, first test failed.

The tests run in the order the price report applies them, so a line that
fails several gets the earliest:

1. ``short``: fewer than eight fields (split at every comma, trailing empty
   fields removed);
2. ``header``: first field exactly ``InvoiceNo``;
3. ``malformed_price``: the stripped price is not a Java double literal;
4. ``blank_country``: the stripped country is empty;
5. ``negative_price``: below zero, ``-Infinity`` included (``-0.0`` is not);
6. ``nan_price``: NaN.

Lines passing every test get ``accepted``.  The reason is one ``CASE``
expression over the parsed parts of the line, so classifying and
quarantining is a narrow map-only step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import COUNTRY, UNIT_PRICE, record_view
from tillroll.functions.numbers import is_valid_price, parse_price
from tillroll.functions.text import strip_controls
from tillroll.operators.aggregates import count_by_key
from tillroll.operators.records import HEADER_FIRST_FIELD

# Reject reasons in the order they are tested, then the label of a clean line.
REJECT_REASONS = (
    "short",
    "header",
    "malformed_price",
    "blank_country",
    "negative_price",
    "nan_price",
)
ACCEPTED = "accepted"


def reason_column(
    is_wide: Column, is_header: Column, price: Column, country: Column
) -> Column:
    """The first failed test, or ``accepted``, from already computed parts.

    ``price`` is the parsed price (null when malformed) and ``country`` the
    stripped country; pass columns rather than expressions so each part is
    computed once.
    """
    return (
        F.when(~is_wide, F.lit("short"))
        .when(is_header, F.lit("header"))
        .when(price.isNull(), F.lit("malformed_price"))
        .when(F.coalesce(country, F.lit("")) == F.lit(""), F.lit("blank_country"))
        .when(price < F.lit(0.0), F.lit("negative_price"))
        .when(F.isnan(price), F.lit("nan_price"))
        .otherwise(F.lit(ACCEPTED))
    )


def _with_reason(lines: DataFrame, line_col: str, quoted: bool, keep: list[str]) -> DataFrame:
    # Two projections: the parsed parts, then the reason over them, so the
    # price is parsed once although several tests read it.
    view = record_view(F.col(line_col), quoted, shared=True)
    kept = [F.col(c) for c in keep]
    parts = lines.select(
        *kept,
        view.is_wide.alias("_wide"),
        F.coalesce(view.field(1) == F.lit(HEADER_FIRST_FIELD), F.lit(False)).alias("_header"),
        parse_price(view.field(UNIT_PRICE)).alias("_price"),
        strip_controls(view.field(COUNTRY)).alias("_country"),
    )
    reason = reason_column(F.col("_wide"), F.col("_header"), F.col("_price"), F.col("_country"))
    return parts.select(*kept, reason.alias("reason"))


def classify_lines(lines: DataFrame, line_col: str = "line", quoted: bool = False) -> DataFrame:
    """Every line with a ``reason`` column; input columns are kept."""
    return _with_reason(lines, line_col, quoted, list(lines.columns))


def rejected_lines(lines: DataFrame, line_col: str = "line", quoted: bool = False) -> DataFrame:
    """Lines that give no price to the statistics, each with its first reason.

    Lines are first filtered with one cheap test (a record with a non-blank
    country and a valid price is accepted, the price read once), so the
    reason is worked out only for the few rejected lines.
    """
    view = record_view(F.col(line_col), quoted)
    country = strip_controls(view.field(COUNTRY))
    accepted = (
        view.is_record
        & (country != F.lit(""))
        & is_valid_price(parse_price(view.field(UNIT_PRICE)))
    )
    rejected = lines.where(~F.coalesce(accepted, F.lit(False)))
    return _with_reason(rejected, line_col, quoted, list(lines.columns))


def reason_counts(lines: DataFrame, line_col: str = "line", quoted: bool = False) -> DataFrame:
    """Number of lines per reason, ``accepted`` included; sums to the line count."""
    classified = classify_lines(lines.select(line_col), line_col, quoted).select("reason")
    return count_by_key(classified, "reason", "line_count")
