"""Turning export lines into records, and filtering and typing them.

Every function takes a DataFrame and returns one, so steps chain with
``DataFrame.transform``.  All work is done by built-in expressions, which keep
the whole per-row pipeline inside one whole-stage-codegen span and let
Catalyst prune the fields a report does not use.

A *record* is an export line with at least eight fields (split at every comma,
trailing empty fields removed) whose first field is not exactly
``InvoiceNo``.  Repeated header lines therefore drop wherever they occur, but a
header preceded by a byte-order mark does not match and is read as data.

Two entry points exist for the same rules.  ``parse_records`` returns the
complete parse of every line (field count, eight fields, nothing dropped), and
the ``drop_*`` steps filter it.  ``export_records`` fuses parsing with the width
and header tests, which it runs as substring searches inside the filter; the
row-level outputs (malformed lines) use it.  The per-key
summaries use ``tillroll.operators.keyed`` instead.  Tests check all three
agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import (
    COUNTRY,
    FIELD_NAMES,
    HEADER_NAMES,
    RECORD_WIDTH,
    field,
    field_count,
    record_view,
    split_fields,
    split_fields_quoted,
    UNIT_PRICE,
)
from tillroll.functions.numbers import is_valid_price, parse_price, parse_price_checked
from tillroll.functions.text import strip_controls, strip_controls_checked

HEADER_FIRST_FIELD = HEADER_NAMES[0]


def parse_records(lines: DataFrame, line_col: str = "line", quoted: bool = False) -> DataFrame:
    """Split every line into the eight named fields plus ``field_count``.

    Nothing is dropped or cast.  Fields are untrimmed text, null where the line
    has fewer fields; fields after the eighth are ignored.  With
    ``quoted=True`` fields are read as quoted CSV and a line with an open quote
    gets ``field_count`` 0 and null fields.  Existing columns are kept.
    """
    splitter = split_fields_quoted if quoted else split_fields
    parts = splitter(F.col(line_col))
    with_parts = lines.withColumn("_fields", parts)
    fields = F.col("_fields")
    return with_parts.select(
        *[F.col(c) for c in lines.columns],
        *[field(fields, i + 1).alias(name) for i, name in enumerate(FIELD_NAMES)],
        field_count(fields).cast("int").alias("field_count"),
    )


def drop_short_records(records: DataFrame) -> DataFrame:
    """Keep parsed rows with at least eight fields."""
    return records.where(F.col("field_count") >= RECORD_WIDTH)


def drop_header_rows(records: DataFrame, column: str = "invoice_no") -> DataFrame:
    """Drop rows whose first field is exactly ``InvoiceNo`` (untrimmed, case-sensitive)."""
    return records.where(~F.col(column).eqNullSafe(F.lit(HEADER_FIRST_FIELD)))


def export_records(lines: DataFrame, line_col: str = "line", quoted: bool = False) -> DataFrame:
    """Records of an export: parse, then keep wide enough non-header lines.

    Equivalent to ``parse_records`` followed by ``drop_short_records`` and
    ``drop_header_rows``, minus the ``field_count`` column.  The record test
    uses substring searches, which a filter evaluates cheaply; the kept lines
    are then split once for all eight fields.
    """
    if quoted:
        parsed = parse_records(lines, line_col, quoted=True)
        return parsed.transform(drop_short_records).transform(drop_header_rows).drop(
            "field_count"
        )
    kept = lines.where(record_view(F.col(line_col)).is_record)
    shared = record_view(F.col(line_col), shared=True)
    return kept.select(
        *[F.col(c) for c in lines.columns],
        *[shared.field(i + 1).alias(name) for i, name in enumerate(FIELD_NAMES)],
    )


def records_from_columns(rows: DataFrame) -> DataFrame:
    """Records from rows already split into the eight columns.

    Header rows read as data (``invoice_no`` exactly ``InvoiceNo``) are dropped;
    a missing field is treated like an empty one by the later steps.
    """
    return rows.transform(drop_header_rows)


def clean_key(records: DataFrame, key: str, output: str | None = None) -> DataFrame:
    """Strip U+0000..U+0020 from both ends of ``key`` and drop blank or null keys.

    The cleaned value replaces ``key`` unless ``output`` names a new column.
    Keys stay case-sensitive and are not Unicode-normalized.
    """
    out = output or key
    cleaned = records.withColumn(out, strip_controls(F.col(key)))
    return cleaned.where(F.col(out) != F.lit(""))


def cast_price(records: DataFrame, column: str = "unit_price", output: str = "price") -> DataFrame:
    """Add ``output``: the stripped price read as a Java double, null when malformed."""
    return records.withColumn(output, parse_price(F.col(column)))


def keep_valid_prices(records: DataFrame, column: str = "price") -> DataFrame:
    """Keep rows whose price parsed and is zero or more and not NaN."""
    return records.where(is_valid_price(F.col(column)))


def malformed_prices(records: DataFrame, column: str = "unit_price") -> DataFrame:
    """Rows whose price field is missing or not a Java double literal.

    Apply after the width and header tests but before any key cleaning: a
    malformed price is reported even when the country is blank.  Negative and
    NaN prices are numbers, so they are not listed.
    """
    return records.where(parse_price(F.col(column)).isNull())


def valid_records(lines: DataFrame, line_col: str = "line", quoted: bool = False) -> DataFrame:
    """Usable records with cleaned ``country`` and typed ``price``.

    Records with a blank country are dropped.  ``price`` is null unless it is
    a valid price (parsed, ``>= 0``, not NaN); rows with a malformed or
    invalid price are kept, so the same table feeds both counts and
    statistics.  The filter reads each field it needs once; the kept lines
    are then split once for all eight fields, and the price is parsed once,
    in its own projection.
    """
    view = record_view(F.col(line_col), quoted)
    kept = lines.where(view.is_record & (strip_controls(view.field(COUNTRY)) != F.lit("")))
    shared = record_view(F.col(line_col), quoted, shared=True)
    names = [*lines.columns, *FIELD_NAMES]
    parts = kept.select(
        *[F.col(c) for c in lines.columns],
        *[shared.field(i + 1).alias(name) for i, name in enumerate(FIELD_NAMES[:-1])],
        strip_controls_checked(shared.field(COUNTRY)).alias("country"),
        parse_price_checked(shared.field(UNIT_PRICE)).alias("_price"),
    )
    price = F.col("_price")
    return parts.select(*names, F.when(is_valid_price(price), price).alias("price"))
