"""Typed readers for the retail tables stored as Parquet.

Schemas are given explicitly, never inferred, and each reader returns the
table lazily: Catalyst prunes unused columns and pushes filters into the
Parquet scan.

``retail_lines``
    One row per physical line of an export file: ``line_id``, ``file_name``,
    ``line_no`` and the raw ``line`` text.
``retail_records``
    Invoice lines already split into the eight columns, all text.
``retail_feed``
    Raw lines as they arrive on a feed: ``feed_offset``, ``arrived_at``,
    ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tillroll.functions.fields import FIELD_NAMES

RETAIL_LINES = "retail_lines"
RETAIL_RECORDS = "retail_records"
RETAIL_FEED = "retail_feed"

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
RECORDS_SCHEMA = StructType([StructField(name, StringType()) for name in FIELD_NAMES])
FEED_SCHEMA = StructType(
    [
        StructField("feed_offset", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

SCHEMAS = {RETAIL_LINES: LINES_SCHEMA, RETAIL_RECORDS: RECORDS_SCHEMA, RETAIL_FEED: FEED_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A retail table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETAIL_LINES)


def read_retail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETAIL_RECORDS)


def read_retail_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETAIL_FEED)
