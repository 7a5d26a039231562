"""Exact values at given ranks of a large table, without sorting it in one task."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import work_folder


def values_at_shares(spark: SparkSession, values: DataFrame, parts: int) -> dict[str, list]:
    """The values that cut each measure of ``values`` (``measure``, ``value``) into equal parts.

    For every measure the result lists its ``ceil(i * n / parts)``-th smallest
    value for i from 1 to ``parts - 1``, where n is the number of its rows.

    Equal values are first reduced to a count.  The distinct values are then
    split into ranges, so a rank needs only the totals of the ranges before it
    (one row per range and measure, added up here) and a count within its own.
    """
    folder = work_folder(spark, "value-counts")
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("rows"))
    counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    placed = spark.read.parquet(folder)

    totals = placed.groupBy("measure", "range").agg(F.sum("rows").alias("rows")).orderBy("measure", "range").collect()
    wanted = []
    for measure in {row.measure for row in totals}:
        ranges = [row for row in totals if row.measure == measure]
        ranks = [ceil(i * sum(row.rows for row in ranges) / parts) for i in range(1, parts)]
        before = 0
        for row in ranges:
            wanted += [(measure, row.range, i, rank - before) for i, rank in enumerate(ranks) if before < rank <= before + row.rows]
            before += row.rows
    if not wanted:
        return {}

    targets = spark.createDataFrame(wanted, "measure string, range int, cut int, rank long")
    up_to = F.sum("rows").over(Window.partitionBy("measure", "range").orderBy("value"))
    found = (
        placed.join(F.broadcast(targets.select("measure", "range").distinct()), ["measure", "range"], "left_semi")
        .withColumn("last", up_to)
        .join(F.broadcast(targets), ["measure", "range"])
        .where("rank <= last and rank > last - rows")
    )
    cuts: dict[str, dict[int, object]] = {}
    for row in found.select("measure", "cut", "value").collect():
        cuts.setdefault(row.measure, {})[row.cut] = row.value
    return {measure: [at[i] for i in range(parts - 1)] for measure, at in cuts.items()}
