"""Keeping the summaries current while lines arrive on a feed.

The feed is a folder that receives new files (Parquet by default) of rows
``feed_offset, arrived_at, line``; Structured Streaming's file source picks up
each new file exactly once and records its progress in the checkpoint
folder.  Every query below reuses the batch plans of ``tillroll.plans``
unchanged, so a stream and a batch job over the same lines agree.

Two kinds of sink are used:

* Per-key results (counts, price statistics, the count report) come from a
  streaming aggregate whose state (one row per key) lives in the checkpoint.
  After each micro-batch the complete result replaces the previous one, so
  re-running a micro-batch after a failure writes the same table again.  Results
  keep versions (``tillroll.sources.versions``), so they can be read at any time.
  Late lines count like any other: there is no watermark, because a line may
  arrive weeks after its invoice and must still be counted.
* Row-level outputs (rejects, quarantine) are appended through the file sink,
  whose commit log makes each micro-batch visible exactly once to readers that
  read the folder with Spark.  Landed lines go to one folder per micro-batch,
  which a repeated micro-batch replaces.

After a stop, starting the same query with the same checkpoint folder
continues where it left off, without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.aggregates import COUNT_COLUMN
from tillroll.operators.sales import sale_lines
from tillroll.operators.validation import rejected_lines
from tillroll.plans.summaries import (
    malformed_price_lines,
    price_stats_by_country,
    transactions_by_country,
)
from tillroll.sources.reports import replace_report
from tillroll.sources.tables import FEED_SCHEMA
from tillroll.sources.text_lines import write_lines
from tillroll.sources.versions import replace_table

FEED_COLUMNS = ("feed_offset", "arrived_at", "line")


def read_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed folder as an unbounded stream of ``feed_offset, arrived_at, line``."""
    reader = spark.readStream.schema(FEED_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(*FEED_COLUMNS)


def feed_country_counts(feed: DataFrame) -> DataFrame:
    """Streaming ``country, transaction_count`` over all feed lines so far."""
    return transactions_by_country(feed)


def feed_price_stats(feed: DataFrame) -> DataFrame:
    """Streaming per-country min, max and mean of valid prices so far."""
    return price_stats_by_country(feed)


def feed_daily_sales(feed: DataFrame) -> DataFrame:
    """Streaming sale lines and net sales per invoice day and country, every different line once.

    A line with the text of an earlier one is a redelivery, however late it
    comes.  To know it again, the state keeps a 32-byte SHA-256 digest of every
    different sale line for good, so it grows with the feed; a session with
    the RocksDB state store keeps it on disk.  Unusable lines leave no state.
    """
    different = (
        sale_lines(feed, ("line",))
        .select("invoiced_at", "country", "amount", F.unhex(F.sha2("line", 256)).alias("digest"))
        .dropDuplicates(["digest"])
    )
    return different.groupBy(F.to_date("invoiced_at").alias("invoice_date"), "country").agg(
        F.count("*").alias("line_count"), F.sum("amount").cast("decimal(38,2)").alias("net_sales")
    )


def feed_malformed_lines(feed: DataFrame) -> DataFrame:
    """Feed records whose price does not parse: ``feed_offset, arrived_at, line``."""
    return malformed_price_lines(feed.select(*FEED_COLUMNS))


def feed_rejected_lines(feed: DataFrame) -> DataFrame:
    """Feed lines giving no price, with the first test they fail."""
    return rejected_lines(feed.select(*FEED_COLUMNS))


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None, mode: str):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger) if trigger else writer


def _start_stateful(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose state gets ``state_partitions`` partitions on its first run.

    Without a number the session's shuffle partitions hold.  The number is read
    when the query starts for the first time and kept in its checkpoint
    afterwards; the session setting is restored at once.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_result_table(
    result: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Replace the Parquet table at ``table_path`` with the full result after each micro-batch."""
    writer = _writer(result, checkpoint, trigger, "complete").foreachBatch(lambda batch, _: replace_table(batch, table_path))
    return _start_stateful(writer, result.sparkSession, state_partitions)


def start_count_report(
    counts: DataFrame,
    report_path: str,
    checkpoint: str,
    key: str = "country",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Replace the sorted ``key<TAB>count`` report at ``report_path`` after each micro-batch."""
    writer = _writer(counts, checkpoint, trigger, "complete").foreachBatch(
        lambda batch, _: replace_report(batch, report_path, key, COUNT_COLUMN)
    )
    return _start_stateful(writer, counts.sparkSession, state_partitions)


def start_append(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    file_format: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch's rows to files in ``path``, exactly once."""
    return _writer(rows, checkpoint, trigger, "append").format(file_format).start(path)


def start_land_lines(
    feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add every feed line, unchanged, to the text dataset at ``path``.

    Each micro-batch has a folder of its own and replaces it when it is repeated
    after a failure, so every line lands once.  ``path`` belongs to one
    checkpoint; ``scan_lines`` reads it.
    """

    def land(batch: DataFrame, epoch_id: int) -> None:
        write_lines(batch, f"{path}/batch={epoch_id}")

    return _writer(feed.select("line"), checkpoint, trigger, "append").foreachBatch(land).start()
