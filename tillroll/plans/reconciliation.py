"""Checks across the three sources: how they spell countries, and which invoices are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_controls
from tillroll.operators.keyed import count_present, keyed_lines, keyed_split_records
from tillroll.session import work_folder

# U+0000 to U+0020 and the white space of Unicode.
_BLANK = r"[\x00-\x20\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"
_NUMBER = r"^C?([0-9]{1,18})\z"


def country_spellings(lines: DataFrame, records: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Every spelling of a country in the three sources, with one standard name.

    Spellings belong together if they are equal in lower case and without white
    space at both ends. The standard name is the one of them, without that white
    space, that most lines and records have; on ties the lowest. Lines are split
    quote-aware. Spellings of white space alone are left out.
    """
    keys = [keyed_lines(source, quoted=True).select("country") for source in (lines, feed_lines)]
    counts = count_present(keys[0].union(keys[1]).union(keyed_split_records(records).select("country")), "country")
    clean = F.regexp_replace("country", rf"^{_BLANK}|{_BLANK}\z", "")
    spellings = counts.withColumn("clean", clean).where("clean != ''").withColumn("name", F.lower("clean"))
    names = spellings.groupBy("name", "clean").agg(F.sum("transaction_count").alias("n"))
    standard = names.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("fewer"), F.col("clean")))["clean"].alias("standard_name"))
    return spellings.join(standard, "name").select(F.col("country").alias("spelling"), "standard_name", "transaction_count")


def _number(text: Column) -> Column:
    return F.regexp_extract(strip_controls(text), _NUMBER, 1).try_cast("bigint").alias("number")


def missing_invoice_numbers(spark: SparkSession, lines: DataFrame, records: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Gaps in the invoice numbers over the three sources: first and last missing number, and how many.

    A line's number is what stands before its first comma, damaged or not.
    Cancellations (``C536``) share the numbering; anything but up to 18 digits is
    ignored.

    The different numbers are split into ranges and each range is searched on its
    own. Only the ends of the ranges are brought together.
    """
    before_comma = F.substring_index("line", ",", 1)
    found = lines.select(_number(before_comma)).union(feed_lines.select(_number(before_comma))).union(records.select(_number(F.col("invoice_no"))))
    numbers = found.where("number is not null").distinct().repartitionByRange("number").withColumn("range", F.spark_partition_id())
    folder = work_folder(spark, "invoice-numbers")
    numbers.write.parquet(folder)
    placed = spark.read.schema(numbers.schema).parquet(folder)

    following = placed.select("number", F.lead("number").over(Window.partitionBy("range").orderBy("number")).alias("next"))
    ends = placed.groupBy("range").agg(F.min("number").alias("low"), F.max("number").alias("high")).orderBy("low").collect()
    between = spark.createDataFrame([(one.high, other.low) for one, other in zip(ends, ends[1:])], "number long, next long")
    return following.union(between).where("next > number + 1").selectExpr(
        "number + 1 AS first_missing", "next - 1 AS last_missing", "next - number - 1 AS missing_count"
    )
