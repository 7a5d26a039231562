"""Per-key counts and price statistics.

Every aggregate here is algebraic (count, sum, min, max, mean as sum and
count), so Spark plans it as a partial aggregate in each scan task, one
hash exchange of a single row per key and task, and a final aggregate.  A key
that holds a third of all rows therefore costs no more shuffle than any
other, and no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_COLUMN = "transaction_count"
STAT_COLUMNS = ("min_price", "max_price", "avg_price")


def count_by_key(df: DataFrame, key: str, name: str = COUNT_COLUMN) -> DataFrame:
    """Rows per key, as a 64-bit count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def merge_counts(df: DataFrame, key: str, value: str = COUNT_COLUMN) -> DataFrame:
    """Sum partial counts per key, e.g. per-file or earlier and new counts."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))


def _is_positive_zero(value: Column) -> Column:
    return (value == F.lit(0.0)) & ~value.cast("string").startswith("-")


def _minimum(price: Column) -> Column:
    """Minimum that is -0.0 only when every zero of the group is -0.0.

    Spark's ``min`` treats 0.0 and -0.0 as equal and keeps whichever it meets
    first, which depends on partitioning; this makes the sign deterministic.
    """
    lowest = F.min(price)
    any_positive_zero = F.max(F.when(_is_positive_zero(price), F.lit(True)))
    return F.when((lowest == F.lit(0.0)) & any_positive_zero.isNotNull(), F.lit(0.0)).otherwise(
        lowest
    )


def price_stat_columns(price: Column) -> list[Column]:
    # Adding 0.0 turns a negative zero into a positive one: a maximum or mean of
    # zeros never prints as -0.00, while a minimum keeps the sign of -0.0 when
    # all its zeros are negative.
    return [
        _minimum(price).alias(STAT_COLUMNS[0]),
        (F.max(price) + F.lit(0.0)).alias(STAT_COLUMNS[1]),
        (F.avg(price) + F.lit(0.0)).alias(STAT_COLUMNS[2]),
    ]


def stats_by_key(df: DataFrame, key: str, value: str = "price") -> DataFrame:
    """Minimum, maximum and unweighted mean of ``value`` per key, in one pass.

    Null values are ignored; a key whose values are all null still gets a row
    with null statistics, so filter the rows first when only keys with a value
    are wanted.
    """
    return df.groupBy(key).agg(*price_stat_columns(F.col(value)))
