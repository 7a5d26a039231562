"""Text forms of report values.

Prices print with two decimals through ``format_string``, which runs
``java.util.Formatter`` with a US locale: half-up rounding from the shortest
decimal form of the double (``1.005`` prints ``1.01``), ``.`` as the decimal
point, no digit grouping, and ``Infinity`` for an infinite value.
``format_number`` would add grouping commas and round differently, so it is
not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a report's key and its value.
REPORT_SEPARATOR = "\t"


def price_summary(min_price: Column, max_price: Column, avg_price: Column) -> Column:
    """The ``Min: a, Max: b, Avg: c`` text of one group's price statistics."""
    return F.format_string("Min: %.2f, Max: %.2f, Avg: %.2f", min_price, max_price, avg_price)
