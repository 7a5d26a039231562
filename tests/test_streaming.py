"""Streams over arriving feed files, stopped and restarted between arrivals."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from export_samples import CLEAN, DIRTY
from tillroll.plans.summaries import price_stats_by_country, transactions_by_country
from tillroll.sources.reports import read_count_report
from tillroll.sources.tables import FEED_SCHEMA
from tillroll.sources.text_lines import scan_lines
from tillroll.sources.versions import KEPT_VERSIONS, current_folder, read_result_table, versions_folder
from tillroll.streaming import feed as stream


def feed_rows(lines, start=0):
    import datetime as dt

    base = dt.datetime(2023, 1, 2, 8, 0)
    # Arrival times go backwards now and then: a later offset may arrive earlier.
    return [(start + i, base + dt.timedelta(minutes=(i * 7) % 5), line) for i, line in enumerate(lines)]


ARRIVALS = [DIRTY[:8], DIRTY[8:], CLEAN, CLEAN[1:3]]  # the last redelivers two lines


def run_with_restarts(spark, tmp_path, start):
    incoming = str(tmp_path / "incoming")
    checkpoint = str(tmp_path / "checkpoint")
    offset = 0
    for lines in ARRIVALS:
        spark.createDataFrame(feed_rows(lines, offset), FEED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(incoming)
        offset += len(lines)
        query = start(stream.read_feed(spark, incoming, max_files_per_trigger=1), checkpoint)
        query.awaitTermination()
        query.stop()
    # a restart with nothing new changes nothing
    query = start(stream.read_feed(spark, incoming), checkpoint)
    query.awaitTermination()
    query.stop()


def all_lines():
    return [line for lines in ARRIVALS for line in lines]


def batch_lines(spark):
    return spark.createDataFrame(feed_rows(all_lines()), FEED_SCHEMA)


NOW = {"availableNow": True}


def test_streamed_counts_equal_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    run_with_restarts(
        spark, tmp_path, lambda src, cp: stream.start_result_table(stream.feed_country_counts(src), table, cp, NOW)
    )
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == sorted(tuple(r) for r in transactions_by_country(batch_lines(spark)).collect())


def test_streamed_report_equals_batch(spark, tmp_path):
    report = str(tmp_path / "report")
    run_with_restarts(
        spark, tmp_path, lambda src, cp: stream.start_count_report(stream.feed_country_counts(src), report, cp, trigger=NOW)
    )
    got = sorted(tuple(r) for r in read_count_report(spark, report).collect())
    assert got == sorted(tuple(r) for r in transactions_by_country(batch_lines(spark)).collect())
    for folder in (report, current_folder(spark, report)):
        lines = [x for p in sorted(Path(folder).glob("part-*")) for x in p.read_text().splitlines()]
        assert lines == sorted(lines, key=lambda s: s.rsplit("\t", 1)[0].encode())
        assert lines == [f"{key}\t{count}" for key, count in sorted(got, key=lambda row: row[0].encode())]
    # Programs that know nothing of versions read the same lines.
    assert sorted(r.value for r in spark.read.text(report).collect()) == sorted(lines)


def test_streamed_report_is_complete_at_any_time(spark, tmp_path):
    incoming, report = str(tmp_path / "incoming"), str(tmp_path / "report")
    for i in range(14):
        spark.createDataFrame(feed_rows(CLEAN, i * len(CLEAN)), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
    once = {r.country: r.transaction_count for r in transactions_by_country(spark.createDataFrame(feed_rows(CLEAN), FEED_SCHEMA)).collect()}
    feed = stream.read_feed(spark, incoming, max_files_per_trigger=1)
    query = stream.start_count_report(stream.feed_country_counts(feed), report, str(tmp_path / "checkpoint"), trigger=NOW)
    seen = [0]
    while query.isActive:
        version = Path(current_folder(spark, report))
        if str(version) != report:
            lines = [line for part in sorted(version.glob("part-*")) for line in part.read_text().splitlines()]
            times = int(lines[0].split("\t")[1]) // once[min(once)]
            assert lines == [f"{key}\t{times * once[key]}" for key in sorted(once)]
            assert times >= seen[-1]
            seen.append(times)
    query.awaitTermination()
    assert {r.country: r.transaction_count for r in read_count_report(spark, report).collect()} == {k: 14 * n for k, n in once.items()}
    assert len(set(seen)) > 2
    assert len(list(Path(versions_folder(report)).iterdir())) == KEPT_VERSIONS


def test_streamed_stats_equal_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    run_with_restarts(
        spark, tmp_path, lambda src, cp: stream.start_result_table(stream.feed_price_stats(src), table, cp, NOW)
    )
    got = {r.country: tuple(r)[1:] for r in spark.read.parquet(table).collect()}
    want = {r.country: tuple(r)[1:] for r in price_stats_by_country(batch_lines(spark)).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][:2] == values[:2]
        assert abs(got[key][2] - values[2]) < 1e-9


def test_redelivered_lines_count_once_after_any_restart(spark, tmp_path):
    from datetime import date
    from decimal import Decimal

    def sale(invoice, day, quantity, price, country="Kestria"):
        return f"{invoice},85123A,LANTERN,{quantity},{day} 8:05,{price},17850,{country}"

    first, late, cancelled = sale(1, "1/2/2023", 3, "1.10"), sale(2, "1/2/2023", 1, "0.20"), sale("C3", "1/3/2023", -2, "5")
    arrivals = [[first, first, cancelled], ["damaged"], [late, first, sale(1, "1/2/2023", 3, "1.10", "kestria")], [late, cancelled]]
    incoming, checkpoint, table = (str(tmp_path / name) for name in ("incoming", "checkpoint", "table"))
    for i, lines in enumerate(arrivals):
        spark.createDataFrame(feed_rows(lines, i * 10), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        daily = stream.feed_daily_sales(stream.read_feed(spark, incoming))
        stream.start_result_table(daily, table, checkpoint, NOW).awaitTermination()
    assert {tuple(r) for r in read_result_table(spark, table).collect()} == {
        (date(2023, 1, 2), "Kestria", 2, Decimal("3.50")),
        (date(2023, 1, 2), "kestria", 1, Decimal("3.30")),
        (date(2023, 1, 3), "Kestria", 1, Decimal("-10.00")),
    }


def test_streamed_rejects_land_once(spark, tmp_path):
    sink = str(tmp_path / "sink")
    run_with_restarts(
        spark, tmp_path, lambda src, cp: stream.start_append(stream.feed_rejected_lines(src), sink, cp, trigger=NOW)
    )
    got = Counter((r.line, r.reason) for r in spark.read.parquet(sink).collect())
    reasons = Counter(r.reason for r in spark.read.parquet(sink).collect())
    assert sum(got.values()) == sum(reasons.values())
    assert reasons["malformed_price"] == 5 and reasons["header"] == 3  # two in DIRTY, one in CLEAN
    assert "accepted" not in reasons


def test_streamed_lines_land_once(spark, tmp_path):
    dest = str(tmp_path / "landed")
    run_with_restarts(spark, tmp_path, lambda src, cp: stream.start_land_lines(src, dest, cp, NOW))
    assert Counter(r.line for r in scan_lines(spark, dest).collect()) == Counter(all_lines())


def test_streamed_lines_keep_a_leading_mark(spark, tmp_path):
    incoming, dest, checkpoint = (str(tmp_path / name) for name in ("incoming", "landed", "checkpoint"))
    lines = ["\ufeffone", "\ufeff\ufefftwo", "three"]
    for i, line in enumerate(lines):
        spark.createDataFrame(feed_rows([line], i), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        stream.start_land_lines(stream.read_feed(spark, incoming), dest, checkpoint, NOW).awaitTermination()
    assert sorted(r.line for r in scan_lines(spark, dest).collect()) == sorted(lines)


def test_stop_at_any_moment_then_restart(spark, tmp_path):
    import time

    incoming, checkpoint = str(tmp_path / "incoming"), str(tmp_path / "checkpoint")
    table, sink = str(tmp_path / "table"), str(tmp_path / "sink")
    lines = (DIRTY + CLEAN) * 3
    for i in range(0, len(lines), 6):
        spark.createDataFrame(feed_rows(lines[i : i + 6], i), FEED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(incoming)

    def start(trigger):
        source = stream.read_feed(spark, incoming, max_files_per_trigger=1)
        counts = stream.start_result_table(
            stream.feed_country_counts(source), table, checkpoint + "-counts", trigger
        )
        rejects = stream.start_append(
            stream.feed_malformed_lines(source), sink, checkpoint + "-rejects", trigger=trigger
        )
        return counts, rejects

    running = start({"processingTime": "0 seconds"})
    time.sleep(4)  # stop wherever the queries happen to be
    for query in running:
        query.stop()
    for query in start(NOW):
        query.awaitTermination()
        query.stop()

    batch = spark.createDataFrame(feed_rows(lines), FEED_SCHEMA)
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == sorted(tuple(r) for r in transactions_by_country(batch).collect())
    want = Counter(r.feed_offset for r in stream.feed_malformed_lines(batch).collect())
    assert Counter(r.feed_offset for r in spark.read.parquet(sink).collect()) == want
