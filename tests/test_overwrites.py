"""No job deletes what it reads, and odd prices are judged as Java would."""

from __future__ import annotations

import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillroll.functions.numbers import JAVA_DOUBLE_PATTERN
from tillroll.plans.jobs import count_report_job, country_reports_job, merge_count_report_job, price_report_job
from tillroll.sources.text_lines import ingest_lines

LINE = "536365,85123A,LANTERN,6,2023-01-02,2.55,17850,Kestria"


@pytest.fixture
def export(tmp_path):
    folder = tmp_path / "parent" / "export"
    folder.mkdir(parents=True)
    (folder / "lines.csv").write_text(LINE + "\n")
    (tmp_path / "parent" / "neighbour.txt").write_text("stays")
    return folder


@pytest.mark.parametrize("place", [".", "below", ".."])
def test_outputs_that_overlap_the_input_are_refused(spark, export, tmp_path, place):
    source, dest, other = f"file://{export}", str((export / place).resolve()), str(tmp_path / "other")
    jobs = [
        lambda: ingest_lines(spark, source, dest),
        lambda: count_report_job(spark, source, dest),
        lambda: price_report_job(spark, source, dest, other, mode="overwrite"),
        lambda: price_report_job(spark, source, other, dest, mode="overwrite"),
        lambda: country_reports_job(spark, source, other, dest),
        lambda: merge_count_report_job(spark, dest, [source]),
    ]
    for job in jobs:
        with pytest.raises(ValueError, match="destination"):
            job()
    assert (export / "lines.csv").read_text() == LINE + "\n"
    assert (export.parent / "neighbour.txt").read_text() == "stays"


def test_price_report_writes_both_outputs_or_none(spark, export, tmp_path):
    (tmp_path / "rejects").mkdir()
    with pytest.raises(AnalysisException):
        price_report_job(spark, str(export), str(tmp_path / "report"), str(tmp_path / "rejects"))
    assert not (tmp_path / "report").exists()


def test_prices_with_trailing_separators_or_endless_digits_are_malformed(spark):
    texts = ["2.55", "1e1", "0x1.8p1", ".5f", "7.", "2.55\x85", "2.55 ", "2.55 ", "2.55\n", "1" * 40_000 + "x"]
    began = time.monotonic()
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(JAVA_DOUBLE_PATTERN)).collect()
    assert [row[0] for row in rows] == [True] * 5 + [False] * 5
    assert time.monotonic() - began < 20
