"""Ordering of result rows.

Spark's default string collation compares UTF-8 bytes, which is the order the
reports promise: ``UKV`` sorts before ``Ulmaria`` and ``USA`` before
``United Kingdom``, and non-ASCII names sort after all ASCII ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending byte order of ``key`` (a range-partitioned global sort)."""
    return df.orderBy(F.col(key).asc())
