"""Text datasets and reports: modes, guards, round trips and properties."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from export_samples import CLEAN, DIRTY
from tillroll.operators import count_by_key, merge_counts, replicate
from tillroll.plans.jobs import count_report_job, merge_count_report_job, price_report_job
from tillroll.plans.summaries import transactions_by_country, transactions_by_file_and_country
from tillroll.sources import (
    land_lines,
    read_count_report,
    read_stats_report,
    replicate_lines,
    scan_lines,
    write_report,
)


def multiset(df, col="line"):
    return Counter(r[0] for r in df.select(col).collect())


# Made-up odd lines: empty, header, marked with U+FEFF, non-ASCII, long, repeated.
ODD_LINES = ["\ufeffInvoiceNo,x", "", *DIRTY, "Ærholm,Côte Brune", "x" * 5000, "\ufeffdata", "\ufeffdata"]


def test_land_round_trip_keeps_every_line(spark, tmp_path, lines_df):
    df = lines_df(ODD_LINES).repartition(3)
    dest = str(tmp_path / "landed")
    land_lines(df, dest)
    land_lines(df, dest)  # landing twice leaves one copy
    assert multiset(scan_lines(spark, dest)) == Counter(ODD_LINES)


def test_marked_line_is_not_written_first(spark, tmp_path, lines_df):
    df = lines_df(["\ufeffdata", "plain"]).coalesce(1)
    dest = str(tmp_path / "landed")
    land_lines(df, dest)
    assert multiset(scan_lines(spark, dest)) == Counter(["\ufeffdata", "plain"])


def test_replicate_multiplies_every_line(spark, tmp_path, lines_df):
    df = lines_df(ODD_LINES)
    dest = str(tmp_path / "tenfold")
    replicate_lines(df, dest, 10)
    got = multiset(scan_lines(spark, dest))
    assert got == Counter({line: 10 * n for line, n in Counter(ODD_LINES).items()})


def test_copies_take_little_more_room_than_the_lines(spark, tmp_path, lines_df):
    lines = [f"{n},{n * 7919 % 99991},mug,{n % 13},1/2/2023 9:00,2.50,{n * 31 % 977},Kestria" for n in range(5000)]
    dest = tmp_path / "tenfold"
    replicate_lines(lines_df(lines), str(dest), 10)
    assert sum(file.stat().st_size for file in dest.glob("part-*")) < sum(len(line) + 1 for line in lines)
    assert scan_lines(spark, str(dest)).count() == 50_000


def test_marked_lines_survive_at_the_start_of_every_file(spark, tmp_path, lines_df):
    # Made-up lines; each file of seven holds copies of two of them.
    marked = ["\ufeffa", "\ufeff\ufeffb", "c", "\ufeffd"]
    dest = tmp_path / "tenfold"
    replicate_lines(lines_df(marked).coalesce(1), str(dest), 10, lines_per_file=7)
    assert len(list(dest.glob("part-*"))) == 6
    assert multiset(scan_lines(spark, str(dest))) == Counter({m: 10 for m in marked})


@pytest.mark.parametrize("dest", ["src", "src/inner", "src/./inner/.."])
def test_destination_inside_source_is_refused(spark, tmp_path, lines_df, dest):
    (tmp_path / "src").mkdir()
    (tmp_path / "src" / "keep.txt").write_text("kept\n")
    with pytest.raises(ValueError):
        land_lines(lines_df(CLEAN), str(tmp_path / dest), sources=[str(tmp_path / "src")])
    with pytest.raises(ValueError):
        replicate_lines(lines_df(CLEAN), str(tmp_path / dest), 10, sources=[str(tmp_path / "src")])
    assert (tmp_path / "src" / "keep.txt").read_text() == "kept\n"


def test_report_fails_when_output_exists(spark, tmp_path, lines_df):
    src = tmp_path / "in"
    land_lines(lines_df(CLEAN), str(src))
    out = tmp_path / "out"
    out.mkdir()
    (out / "old.txt").write_text("old\n")
    with pytest.raises(AnalysisException):
        price_report_job(spark, str(src), str(out), str(tmp_path / "rejects"))
    assert [p.name for p in out.iterdir()] == ["old.txt"]
    assert not (tmp_path / "rejects").exists()


def test_count_report_replaces_earlier(spark, tmp_path, lines_df):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    land_lines(lines_df(DIRTY), src)
    count_report_job(spark, src, out)
    land_lines(lines_df(CLEAN), src)
    count_report_job(spark, src, out)
    got = {r.country: r.transaction_count for r in read_count_report(spark, out).collect()}
    assert got == {"France": 2, "USA": 1, "United Kingdom": 3}


def test_partitioned_report_files_are_sorted_and_disjoint(spark, tmp_path, lines_df):
    lines = [f"{i},A,B,1,d,1,7,C{i % 37:02d}" for i in range(500)]
    src, out = str(tmp_path / "in"), tmp_path / "out"
    land_lines(lines_df(lines), src)
    count_report_job(spark, src, str(out), num_partitions=4)
    parts = sorted(out.glob("part-*"))
    assert 1 <= len(parts) <= 4
    seen: list[str] = []
    for part in parts:
        keys = [line.rsplit("\t", 1)[0] for line in part.read_text().splitlines() if line]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
        seen.extend(keys)
    assert sorted(seen) == sorted(f"C{i:02d}" for i in range(37))


def test_report_reader_splits_at_last_tab(spark, tmp_path):
    df = spark.createDataFrame([("a\tb", 3), ("c", 4)], "country string, transaction_count bigint")
    path = str(tmp_path / "report")
    write_report(df, path, "country", "transaction_count")
    got = sorted(tuple(r) for r in read_count_report(spark, path).collect())
    assert got == [("a\tb", 3), ("c", 4)]


def test_stats_report_round_trip_within_half_a_cent(spark, tmp_path, lines_df):
    lines = [f"{i},A,B,1,d,{p},7,K{i % 3}" for i, p in enumerate(["1.005", "2.333", "-0.0", "Infinity", "0", "7.1"])]
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    land_lines(lines_df(lines), src)
    price_report_job(spark, src, out, str(tmp_path / "rejects"))
    got = {r.country: r for r in read_stats_report(spark, out).collect()}
    assert tuple(got["K0"])[1:] == (1.01, float("inf"), float("inf"))  # 1.005 and Infinity
    assert tuple(got["K1"])[1:] == (0.0, 2.33, 1.17)  # 2.333 and 0
    assert tuple(got["K2"])[1:] == (0.0, 7.1, 3.55)  # -0.0 prints -0.00, read back as zero


def test_replication_multiplies_counts(spark, lines_df):
    df = lines_df(DIRTY)
    once = {r.country: r.transaction_count for r in transactions_by_country(df).collect()}
    tenfold = {r.country: r.transaction_count for r in transactions_by_country(replicate(df, 10)).collect()}
    assert tenfold == {k: 10 * v for k, v in once.items()}


def test_merged_partial_counts_equal_direct_count(spark, lines_df):
    df = lines_df(DIRTY[:9], "a.csv").unionByName(lines_df(DIRTY[9:], "b.csv"))
    partial = transactions_by_file_and_country(df)
    merged = {r.country: r.transaction_count for r in merge_counts(partial, "country").collect()}
    direct = {r.country: r.transaction_count for r in transactions_by_country(df).collect()}
    assert merged == direct


def test_incremental_merge_equals_full_count(spark, tmp_path, lines_df):
    earlier, new, report = (str(tmp_path / n) for n in ("earlier", "new", "report"))
    land_lines(lines_df(DIRTY), earlier)
    land_lines(lines_df(CLEAN), new)
    count_report_job(spark, earlier, report)
    merge_count_report_job(spark, report, [new])
    got = {r.country: r.transaction_count for r in read_count_report(spark, report).collect()}
    full = transactions_by_country(lines_df(DIRTY).unionByName(lines_df(CLEAN)))
    assert got == {r.country: r.transaction_count for r in full.collect()}
    merge_count_report_job(spark, report, [])
    assert {r.country: r.transaction_count for r in read_count_report(spark, report).collect()} == got


def test_count_is_independent_of_partitioning(spark, lines_df):
    df = lines_df(DIRTY * 3)
    baseline = sorted(tuple(r) for r in count_by_key(df, "line").collect())
    for n in (1, 5, 13):
        assert sorted(tuple(r) for r in count_by_key(df.repartition(n), "line").collect()) == baseline
    assert df.where(F.col("line") == "").count() == 3


def test_ingest_and_scaled_count(spark, tmp_path, lines_df):
    from tillroll.plans.summaries import scaled_transactions_by_country
    from tillroll.sources import ingest_lines

    src, dest = tmp_path / "src", str(tmp_path / "dest")
    src.mkdir()
    (src / "export.csv").write_text("\n".join(DIRTY) + "\n")
    ingest_lines(spark, str(src), dest)
    once = {r.country: r.transaction_count for r in transactions_by_country(scan_lines(spark, dest)).collect()}
    tenfold = scaled_transactions_by_country(scan_lines(spark, dest), 10)
    assert {r.country: r.transaction_count for r in tenfold.collect()} == {k: 10 * v for k, v in once.items()}


def test_marked_lines_survive_a_session_file_size_limit(spark, tmp_path, lines_df):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        df = lines_df(["plain", "\ufeffmarked", "\ufeffmarked"]).coalesce(1)
        dest = str(tmp_path / "landed")
        land_lines(df, dest)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert multiset(scan_lines(spark, dest)) == Counter(["plain", "\ufeffmarked", "\ufeffmarked"])


def test_task_holding_only_marked_lines(spark, tmp_path, lines_df):
    # Made-up lines that all start with U+FEFF, one of them with two marks.
    marked = ["\ufeffa", "\ufeffb", "\ufeff\ufeffc"]
    for order in (marked, marked[::-1]):
        dest = str(tmp_path / f"landed-{order[0]}")
        land_lines(lines_df(order).coalesce(1), dest)
        assert multiset(scan_lines(spark, dest)) == Counter(marked)
    dest = str(tmp_path / "tenfold")
    replicate_lines(lines_df(marked).repartition(5), dest, 10)
    assert multiset(scan_lines(spark, dest)) == Counter({m: 10 for m in marked})


def test_marked_keys_survive_reports_and_merges(spark, tmp_path, lines_df):
    # Made-up keys: with and without a leading U+FEFF they are different countries.
    lines = lines_df([f"1,A,mug,1,2020-01-01,2.50,7,{country}" for country in ("﻿Kestria", "﻿Kestria", "Kestria")])
    source, report = str(tmp_path / "lines"), str(tmp_path / "report")
    land_lines(lines, source)
    count_report_job(spark, source, report, num_partitions=4)
    assert sorted(map(tuple, read_count_report(spark, report).collect())) == [("Kestria", 1), ("﻿Kestria", 2)]
    merge_count_report_job(spark, report, [source])
    assert sorted(map(tuple, read_count_report(spark, report).collect())) == [("Kestria", 2), ("﻿Kestria", 4)]
