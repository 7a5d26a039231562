"""One projection per line for the summaries: a cleaned key and a valid price.

The filter-style steps in ``records`` read naturally, but Spark evaluates a
pushed-down filter condition without sharing sub-expressions, so a chain of
filters on a parsed price re-parses it once per test.  The summaries instead
compute, in a single projection where Spark does share sub-expressions:

* the key, null unless the line is a record and the stripped key is non-blank;
* the price, null unless the key is present and the price is valid.

Lines that are not records, or have a blank key, fall into one null-key
group, and the aggregates below drop that group with a condition on an
aggregate value, which Catalyst keeps after the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import COUNTRY, CUSTOMER_ID, STOCK_CODE, UNIT_PRICE, record_view
from tillroll.functions.numbers import is_valid_price, parse_price_checked
from tillroll.functions.text import strip_controls_checked
from tillroll.operators.aggregates import COUNT_COLUMN, STAT_COLUMNS, price_stat_columns, stats_by_key
from tillroll.operators.records import HEADER_FIRST_FIELD

# Keys a summary can group by, and their 1-based field positions.
KEY_POSITIONS = {"country": COUNTRY, "stock_code": STOCK_CODE, "customer_id": CUSTOMER_ID}


def _keyed(
    rows: DataFrame,
    is_record: Column,
    raw_key: Column,
    raw_price: Column,
    key: str,
    keep: tuple,
) -> DataFrame:
    """Three narrow projections: raw fields, cleaned values, then key and price.

    Spark shares common sub-expressions within a projection only where they are
    always evaluated, not inside conditional branches; splitting the work into
    stages, each reusing the previous stage's columns more than once, keeps
    Catalyst from merging them and so computes every field exactly once.  All
    three stages run in the same code-generated span.
    """
    kept = [F.col(c) for c in keep]
    raw = rows.select(
        *kept,
        is_record.alias("_record"),
        raw_key.alias("_key"),
        raw_price.alias("_price"),
    )
    record = F.col("_record")
    cleaned = raw.select(
        *kept,
        F.when(record, strip_controls_checked(F.col("_key"))).alias("_key"),
        F.when(record, parse_price_checked(F.col("_price"))).alias("_price"),
    )
    present = F.col("_key") != F.lit("")
    price = F.col("_price")
    return cleaned.select(
        *kept,
        F.when(present, F.col("_key")).alias(key),
        F.when(present & is_valid_price(price), price).alias("price"),
    )


def keyed_lines(
    lines: DataFrame,
    key: str = "country",
    quoted: bool = False,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``keep`` columns, the cleaned ``key`` and the valid ``price`` of every line."""
    view = record_view(F.col(line_col), quoted, shared=True)
    return _keyed(
        lines,
        view.is_record,
        view.field(KEY_POSITIONS[key]),
        view.field(UNIT_PRICE),
        key,
        keep,
    )


def keyed_split_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same for rows already split into columns: ``country`` and ``price``.

    Header rows read as data (``invoice_no`` exactly ``InvoiceNo``) get no key.
    Rows without a country can never count, so they are filtered first, a
    test the Parquet reader applies while scanning.
    """
    is_record = ~F.col("invoice_no").eqNullSafe(F.lit(HEADER_FIRST_FIELD))
    with_country = records.where(F.col("country").isNotNull())
    return _keyed(with_country, is_record, F.col("country"), F.col("unit_price"), "country", keep)


def count_present(df: DataFrame, keys: list[str] | str, name: str = COUNT_COLUMN) -> DataFrame:
    """Rows per key, over rows whose last key column is not null."""
    keys = [keys] if isinstance(keys, str) else keys
    counted = df.groupBy(*keys).agg(F.count(keys[-1]).alias(name))
    return counted.where(F.col(name) > F.lit(0))


def stats_present(df: DataFrame, key: str) -> DataFrame:
    """Price statistics per key over non-null prices; keys without one are dropped."""
    # A minimum is null exactly where every price is.
    return stats_by_key(df, key).where(F.col(STAT_COLUMNS[0]).isNotNull())


def count_and_stats_present(df: DataFrame, key: str, name: str = COUNT_COLUMN) -> DataFrame:
    """Rows per non-null key and the statistics of its non-null prices."""
    stats = df.groupBy(key).agg(F.count(key).alias(name), *price_stat_columns(F.col("price")))
    return stats.where(F.col(name) > F.lit(0))
