"""Multiplying a dataset for scaling runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replicate(df: DataFrame, factor: int = 10, copy_col: str | None = None) -> DataFrame:
    """Every row ``factor`` times, headers and repeats included.

    One scan feeds a generator that emits the copies, so the input is read
    once instead of ``factor`` times as a chain of unions would.  Each copy is a
    separate row, so no two lines ever fuse.  ``copy_col`` optionally keeps the
    copy number (1 to ``factor``).
    """
    if factor < 1:
        raise ValueError(f"factor must be at least 1, got {factor}")
    name = copy_col or "_copy"
    copies = df.withColumn(name, F.explode(F.sequence(F.lit(1), F.lit(factor))))
    return copies if copy_col else copies.drop(name)
