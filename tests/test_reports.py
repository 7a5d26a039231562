"""Golden and edge-case tests: input files to report text."""

from __future__ import annotations

from pathlib import Path

import pytest

from export_samples import (
    CLEAN,
    CLEAN_COUNTS,
    CLEAN_STATS,
    DIRTY,
    DIRTY_COUNTS,
    DIRTY_MALFORMED_INVOICES,
    DIRTY_STATS,
    HEADER,
    priced,
)
from tillroll.plans.jobs import count_report_job, price_report_job


def write_file(folder: Path, text: str | bytes, name: str = "part.csv") -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    if isinstance(text, bytes):
        path.write_bytes(text)
    else:
        path.write_text(text, encoding="utf-8")
    return folder


def report_text(folder: Path) -> list[str]:
    """Lines of all part files, read in file-name order."""
    out: list[str] = []
    for part in sorted(folder.glob("part-*")):
        out.extend(line for line in part.read_text(encoding="utf-8").split("\n") if line)
    return out


def run_count(spark, tmp_path: Path, text: str | bytes) -> list[str]:
    src = write_file(tmp_path / "in", text)
    count_report_job(spark, str(src), str(tmp_path / "out"))
    return report_text(tmp_path / "out")


def run_stats(spark, tmp_path: Path, text: str | bytes) -> tuple[list[str], list[str]]:
    src = write_file(tmp_path / "in", text)
    price_report_job(spark, str(src), str(tmp_path / "out"), str(tmp_path / "rejects"))
    return report_text(tmp_path / "out"), report_text(tmp_path / "rejects")


def test_clean_counts(spark, tmp_path):
    assert run_count(spark, tmp_path, "\n".join(CLEAN) + "\n") == CLEAN_COUNTS


def test_clean_stats(spark, tmp_path):
    stats, rejects = run_stats(spark, tmp_path, "\n".join(CLEAN) + "\n")
    assert stats == CLEAN_STATS
    assert rejects == []


def test_dirty_counts(spark, tmp_path):
    assert run_count(spark, tmp_path, "\n".join(DIRTY) + "\n") == DIRTY_COUNTS


def test_dirty_stats_and_rejects(spark, tmp_path):
    stats, rejects = run_stats(spark, tmp_path, "\n".join(DIRTY) + "\n")
    assert stats == DIRTY_STATS
    assert sorted(r.split(",")[0] for r in rejects) == sorted(DIRTY_MALFORMED_INVOICES)


@pytest.mark.parametrize("text", ["", HEADER + "\n", HEADER])
def test_empty_and_header_only(spark, tmp_path, text):
    assert run_count(spark, tmp_path, text) == []


def test_crlf_and_leading_byte_order_mark(spark, tmp_path):
    data = ("\ufeff" + "\r\n".join(CLEAN) + "\r\n").encode("utf-8")
    assert run_count(spark, tmp_path, data) == CLEAN_COUNTS


def test_two_marked_copies_in_one_file(spark, tmp_path):
    # Only the mark at the start of the file is dropped; the second header
    # keeps its mark, is read as data and counts under "Country".
    copy = "\ufeff" + "\n".join(CLEAN) + "\n"
    counts = run_count(spark, tmp_path, (copy + copy).encode("utf-8"))
    assert counts == ["Country\t1", "France\t4", "USA\t2", "United Kingdom\t6"]


def test_fused_copies_without_final_newline(spark, tmp_path):
    # Two copies joined without a newline fuse the last row and the next header.
    copy = "\n".join(CLEAN)
    counts = run_count(spark, tmp_path, copy + copy + "\n")
    assert counts == ["France\t4", "USA\t1", "USAInvoiceNo\t1", "United Kingdom\t6"]


@pytest.mark.parametrize(
    "prices, summary",
    [
        (["-0.0"], "Min: -0.00, Max: 0.00, Avg: 0.00"),
        (["-0.0", "-0.0"], "Min: -0.00, Max: 0.00, Avg: 0.00"),
        (["0", "-0.0", "3"], "Min: 0.00, Max: 3.00, Avg: 1.00"),
        (["-0.0", "0", "3"], "Min: 0.00, Max: 3.00, Avg: 1.00"),
        (["1.5d", "0x1p3"], "Min: 1.50, Max: 8.00, Avg: 4.75"),
        (["1", "Infinity"], "Min: 1.00, Max: Infinity, Avg: Infinity"),
        (["+4.25", "2.5E0", ".5", "5.", "1e1"], "Min: 0.50, Max: 10.00, Avg: 4.45"),
        (["0x1.8p1", "3f", "-Infinity", "NaN", "-1"], "Min: 3.00, Max: 3.00, Avg: 3.00"),
        (["1.005"], "Min: 1.01, Max: 1.01, Avg: 1.01"),
        (["1234567.125"], "Min: 1234567.13, Max: 1234567.13, Avg: 1234567.13"),
    ],
)
def test_price_grammar_and_signs(spark, tmp_path, prices, summary):
    stats, _ = run_stats(spark, tmp_path, "\n".join(priced("Kestria", *prices)) + "\n")
    assert stats == [f"Kestria\t{summary}"]


@pytest.mark.parametrize("price", ["inf", "nan", "INFINITY", "n/a", "1_000", "€3.10", "1..20", "0x1p", ""])
def test_malformed_prices_are_rejected(spark, tmp_path, price):
    stats, rejects = run_stats(spark, tmp_path, "\n".join(priced("Kestria", price, "2")) + "\n")
    assert stats == ["Kestria\tMin: 2.00, Max: 2.00, Avg: 2.00"]
    assert len(rejects) == 1


def test_key_trimming_keeps_no_break_space_and_case(spark, tmp_path):
    # Made-up countries: a leading tab, a trailing NUL, a no-break space, case.
    lines = priced("\tValdoria", "1") + priced("Valdoria\x00", "1") + priced("\u00a0Valdoria", "1")
    lines += priced("valdoria", "1") + priced("Ærholm", "1") + priced("UKV", "1") + priced("Ulmaria", "1")
    counts = run_count(spark, tmp_path, "\n".join(lines) + "\n")
    assert counts == [
        "UKV\t1",
        "Ulmaria\t1",
        "Valdoria\t2",
        "valdoria\t1",
        "\u00a0Valdoria\t1",
        "Ærholm\t1",
    ]


def test_both_reports_from_one_scan(spark, tmp_path):
    from tillroll.plans.jobs import country_reports_job

    src = write_file(tmp_path / "in", "\n".join(DIRTY) + "\n")
    country_reports_job(spark, str(src), str(tmp_path / "counts"), str(tmp_path / "stats"))
    assert report_text(tmp_path / "counts") == DIRTY_COUNTS
    assert report_text(tmp_path / "stats") == DIRTY_STATS
