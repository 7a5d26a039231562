"""tillroll: retail invoice-line analytics on Spark.

Reads raw comma-separated export lines (or records already split into
columns, or a live feed of lines), drops headers and unusable rows, sets
aside lines with malformed prices, and reports invoice-line counts and
minimum, maximum and mean unit price per country or other key, as typed
DataFrames or as sorted tab-separated text reports.

Packages:

``tillroll.functions``
    Column expressions: field splitting, trimming, Java-grammar price parsing,
    report formatting.
``tillroll.operators``
    DataFrame-to-DataFrame steps that chain with ``DataFrame.transform``.
``tillroll.sources``
    Parquet tables, text line datasets and text reports.
``tillroll.plans``
    Complete summaries, folder-in/folder-out jobs and table-level queries.
``tillroll.streaming``
    The same summaries kept current over a stream of arriving lines.
"""

__version__ = "0.1.0"
