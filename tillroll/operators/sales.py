"""Typed sale lines: what every analysis of amounts, dates and customers reads.

A *sale line* is an export line, split as quoted CSV, whose fields (stripped of
U+0000..U+0020) can all be typed: invoice, product and country are present, the
quantity is a whole number of at most nine digits, the date is a real one
written ``M/D/YYYY H:MM``, and the price is a number from 0 to below 1e9.
Amounts are exact decimals in cents.  Header lines are neither sale lines nor
unusable; every other line is *unusable* and belongs in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import FIELD_NAMES, HEADER_NAMES, RECORD_WIDTH, field_count, split_fields_quoted
from tillroll.functions.numbers import java_double
from tillroll.functions.text import strip_controls_checked

# Columns of a sale line, after those kept from its source.
SALE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoiced_at timestamp, "
    "unit_price decimal(12,2), customer_id string, country string, amount decimal(20,2), cancelled boolean"
)
SALE_COLUMNS = tuple(part.split()[0] for part in SALE_SCHEMA.split(", "))

PRICE_LIMIT = 1e9
_WHOLE_NUMBER = "^[+-]?[0-9]{1,9}\\z"
_INVOICE_DATE = "^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\\z"


def whole_number(text: Column) -> Column:
    """An optional sign and one to nine ASCII digits as an int; null for anything else."""
    return F.regexp_extract(text, _WHOLE_NUMBER, 0).try_cast("int")


def invoice_time(text: Column) -> Column:
    """``M/D/YYYY H:MM`` as a UTC timestamp; null unless it is a real date and 24-hour time."""
    matched = F.regexp_extract(text, _INVOICE_DATE, 0)
    return F.try_to_timestamp(F.concat(matched, F.lit(" +00:00")), F.lit("M/d/yyyy H:mm XXX"))


def only_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Rows that meet ``condition``, which is evaluated on columns that are already computed.

    An ordinary filter moves below the projections that compute its columns and
    works them out a second time.  One array element per wanted row does not.
    """
    return rows.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_wanted")).drop("_wanted")


def _typed(lines: DataFrame, keep: tuple[str, ...], line_col: str) -> DataFrame:
    """Every line with its typed fields, ``_sale`` (all of them usable) and ``_header``.

    Each step reads the columns of the one before more than once, which keeps
    Spark from merging them; so every field is found, stripped and read once.
    """
    kept = [F.col(name) for name in keep]
    parts = lines.select(*kept, split_fields_quoted(F.col(line_col)).alias("_fields"))
    fields = F.col("_fields")
    raw = parts.select(
        *kept,
        (field_count(fields) >= RECORD_WIDTH).alias("_wide"),
        F.coalesce(F.get(fields, F.lit(0)) == F.lit(HEADER_NAMES[0]), F.lit(False)).alias("_header"),
        *[F.get(fields, F.lit(i)).alias(f"_{name}") for i, name in enumerate(FIELD_NAMES)],
    )
    text = raw.select(
        *kept, "_wide", "_header", *[strip_controls_checked(F.col(f"_{name}")).alias(f"_{name}") for name in FIELD_NAMES]
    )
    typed = text.select(
        *kept,
        "_wide",
        "_header",
        F.col("_invoice_no").alias("invoice_no"),
        F.col("_stock_code").alias("stock_code"),
        F.nullif("_description", F.lit("")).alias("description"),
        whole_number(F.col("_quantity")).alias("quantity"),
        invoice_time(F.col("_invoice_date")).alias("invoiced_at"),
        java_double(F.col("_unit_price")).alias("_price"),
        F.nullif("_customer_id", F.lit("")).alias("customer_id"),
        F.col("_country").alias("country"),
    )
    price = F.col("_price")
    sale = (
        F.col("_wide")
        & ~F.col("_header")
        & (F.col("invoice_no") != "")
        & (F.col("stock_code") != "")
        & (F.col("country") != "")
        & F.col("quantity").isNotNull()
        & F.col("invoiced_at").isNotNull()
        # NaN is greater than every number here, so it fails the second test.
        & (price >= F.lit(0.0))
        & (price < F.lit(PRICE_LIMIT))
    )
    return typed.withColumn("_sale", F.coalesce(sale, F.lit(False)))


def sale_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",), line_col: str = "line") -> DataFrame:
    """The sale lines among ``lines``: the ``keep`` columns, then ``SALE_COLUMNS``.

    Repeated lines stay separate rows.  An empty description or customer is
    null.  ``unit_price`` is the price rounded half-up to cents, read from the
    shortest decimal form of the double, ``amount`` is the quantity times that,
    and ``cancelled`` says whether the invoice number starts with ``C``.
    """
    sales = only_where(_typed(lines, keep, line_col), F.col("_sale"))
    priced = sales.withColumn("unit_price", F.col("_price").cast("decimal(12,2)"))
    return priced.select(
        *keep,
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoiced_at",
        "unit_price",
        "customer_id",
        "country",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)").alias("amount"),
        F.col("invoice_no").startswith("C").alias("cancelled"),
    )


def unusable_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Lines that are neither sale lines nor headers: the ``keep`` columns and the unchanged line."""
    typed = _typed(lines, (*keep, line_col), line_col)
    return only_where(typed, ~F.col("_sale") & ~F.col("_header")).select(*keep, line_col)


def purchases(sales: DataFrame) -> DataFrame:
    """Sale lines of goods sold: not cancelled, with a quantity above 0."""
    return sales.where(~F.col("cancelled") & (F.col("quantity") > 0))
