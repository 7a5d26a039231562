"""Sale lines and their analyses on hand-written lines."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tillroll.operators.ranks import values_at_shares
from tillroll.operators.sales import sale_lines, unusable_lines
from tillroll.plans import sales
from tillroll.plans.jobs import count_report_job, merge_count_report_job
from tillroll.sources.reports import read_count_report, write_report


def line(invoice="1", product="A", quantity="1", date="1/2/2023 8:05", price="2", customer="7", country="Kestria", text="MUG"):
    return f"{invoice},{product},{text},{quantity},{date},{price},{customer},{country}"


def sales_of(lines_df, *lines):
    return sale_lines(lines_df(list(lines)))


def test_fields_are_stripped_and_typed(lines_df):
    row = sales_of(lines_df, line("C9", " A\t", " -3 ", "12/31/2023 23:59", " 1.005d", "", "\tKestria ", '"MUG, ""BIG"""')).first()
    assert row.asDict() == {
        "line_id": 1,
        "invoice_no": "C9",
        "stock_code": "A",
        "description": 'MUG, "BIG"',
        "quantity": -3,
        "invoiced_at": datetime(2023, 12, 31, 23, 59),
        "unit_price": Decimal("1.01"),
        "customer_id": None,
        "country": "Kestria",
        "amount": Decimal("-3.03"),
        "cancelled": True,
    }


UNUSABLE = [
    line(date="2/29/2023 8:05"),
    line(date="1/2/2023 24:00"),
    line(date="001/2/2023 8:05"),
    line(date="1/2/2023 8:5"),
    line(date="1/2/0000 8:05"),
    line(date="2023-01-02 08:05"),
    line(quantity="1234567890"),
    line(quantity="1.0"),
    line(quantity=""),
    line(price="-0.01"),
    line(price="NaN"),
    line(price="inf"),
    line(price="1e9"),
    line(country=" "),
    line(product=""),
    line(invoice="\t"),
    line(text='"open'),
    "1,2,3",
    "",
    " InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
]


def test_every_line_is_a_sale_a_header_or_unusable(spark, lines_df, tmp_path):
    usable = [line(), line(), line(date="2/1/2023 0:00", price="-0.0"), line(price="999999999.99", quantity="+999999999")]
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    lines = lines_df([*usable, header, "InvoiceNo", *UNUSABLE])
    assert [r.line for r in unusable_lines(lines).orderBy("line_id").collect()] == UNUSABLE

    table, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    sales.write_sales_table(lines, table, quarantine)
    stored = sales.read_sales_table(spark, table)
    assert sorted(r.line_id for r in stored.collect()) == [1, 2, 3, 4]
    assert {r.amount for r in stored.where("line_id = 4").collect()} == {Decimal("999999998990000000.01")}
    assert sorted(r.line for r in spark.read.parquet(quarantine).collect()) == sorted(UNUSABLE)
    # A month is a folder, and reading it leaves the other folders alone.
    assert {p.name for p in Path(table).glob("invoice_month=*")} == {"invoice_month=2023-01", "invoice_month=2023-02"}
    february = stored.where("invoice_month = '2023-02'")
    assert [Path(f).parent.name for f in february.select("_metadata.file_path").distinct().toPandas()["file_path"]] == ["invoice_month=2023-02"]
    assert "PartitionFilters: [isnotnull(invoice_month" in february._jdf.queryExecution().executedPlan().toString()


def test_text_after_a_closing_quote_survives_any_separator(lines_df):
    assert sales_of(lines_df, line(text='"MUG"x y')).first().description == "MUGx y"


def test_cancellations_find_the_latest_sale_that_is_large_enough(spark, lines_df):
    rows = sales_of(
        lines_df,
        line("1", quantity="5", date="1/2/2023 8:00"),  # 1
        line("2", quantity="9", date="1/3/2023 8:00"),  # 2
        line("2", quantity="9", date="1/3/2023 8:00"),  # 3: the same again
        line("3", quantity="2", date="1/4/2023 8:00"),  # 4
        line("C4", quantity="-2", date="1/4/2023 8:00"),  # 5: line 4 is not earlier
        line("C5", quantity="-2", date="1/5/2023 0:00"),  # 6
        line("C6", quantity="-6", date="1/5/2023 0:00"),  # 7
        line("C7", quantity="-10", date="1/5/2023 0:00"),  # 8: no sale is large enough
        line("C8", quantity="-1", date="1/5/2023 0:00", customer=""),  # 9
        line("C9", quantity="-1", date="1/5/2023 0:00", customer="07"),  # 10: another customer
        line("C9", quantity="-1", date="1/5/2023 0:00", product="a"),  # 11: another product
        line("C5", quantity="-2", date="1/5/2023 0:00"),  # 12: repeats line 6
        line("5", quantity="0", date="1/4/2023 9:00"),  # 13: nothing was sold
    )
    traced = {r.line_id: (r.sale_line_id, r.days_after_sale) for r in sales.cancellations_traced_to_sales(spark, rows).collect()}
    nothing = (None, None)
    assert traced == {5: (3, 1), 6: (4, 1), 7: (3, 2), 8: nothing, 9: nothing, 10: nothing, 11: nothing, 12: (4, 1)}


def test_pairs_come_only_from_frequent_products(spark, lines_df):
    # 2,001 invoices: a product needs three of them. The first holds 500 rare products besides.
    rows = [line("0", f"R{i}") for i in range(500)]
    rows += [line(str(i), product) for i in range(3) for product in ("B", "a", "A")]
    rows += [line(str(i), "A") for i in range(3, 2001)]
    found = {(r.stock_code_a, r.stock_code_b): r for r in sales.products_bought_together(spark, sales_of(lines_df, *rows)).collect()}
    assert set(found) == {("A", "B"), ("A", "a"), ("B", "a")}
    pair = found["A", "B"]
    assert (pair.basket_count, pair.support, pair.confidence_a_to_b, pair.confidence_b_to_a) == (3, 3 / 2001, 3 / 2001, 1.0)
    assert pair.lift == pytest.approx(1.0)
    assert found["B", "a"].lift == pytest.approx(667.0)


def test_usual_price_is_the_lower_median(spark, lines_df):
    rows = [line(price=p) for p in ("1", "1", "10", "10.01", "20", "0.1", "0.09", "0")] + [line(product="free", price=p) for p in ("0", "0", "0.01")]
    rows = [*rows, line(price="1")]
    unusual = sales.unusual_unit_prices(spark, sales_of(lines_df, *rows)).collect()
    assert sorted((r.line_id, r.usual_price) for r in unusual) == [(i, Decimal(1)) for i in (4, 5, 7, 8)] + [(11, Decimal(0))]


def test_values_at_shares_are_exact(spark):
    values = [("a", i * i % 101) for i in range(1000)] + [("b", 5)] * 3 + [("c", i) for i in range(7)]
    cuts = values_at_shares(spark, spark.createDataFrame(values, "measure string, value long"), 5)
    for name in "abc":
        ordered = sorted(value for measure, value in values if measure == name)
        assert cuts[name] == [ordered[-(-i * len(ordered) // 5) - 1] for i in range(1, 5)]


def test_analyses_of_no_sales_are_empty(spark, lines_df):
    none = sales_of(lines_df, "nothing")
    results = [
        sales.sales_by_country_and_month(none),
        sales.customer_retention_by_cohort(none),
        sales.customer_rfm_scores(spark, none),
        sales.products_bought_together(spark, none),
        sales.unusual_unit_prices(spark, none),
        sales.cancellations_traced_to_sales(spark, none),
    ]
    assert [result.count() for result in results] == [0] * 6


def test_a_merge_that_stops_half_way_leaves_a_readable_report(spark, tmp_path, monkeypatch):
    from tillroll.sources import reports

    for name, count in (("old", 2), ("new", 1)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.csv").write_text(f"{line()}\n" * count)
    report = str(tmp_path / "report")
    count_report_job(spark, str(tmp_path / "old"), report)

    def stops_before(call):
        calls = iter(range(1, 10))

        def write(df, path, *args, **kwargs):
            if next(calls) == call:
                raise OSError("stopped")
            write_report(df, path, *args, **kwargs)

        return write

    def counts():
        return [tuple(r) for r in read_count_report(spark, report).collect()]

    monkeypatch.setattr(reports, "write_report", stops_before(1))
    with pytest.raises(OSError):
        merge_count_report_job(spark, report, [str(tmp_path / "new")])
    assert counts() == [("Kestria", 2)]
    monkeypatch.setattr(reports, "write_report", write_report)
    merge_count_report_job(spark, report, [str(tmp_path / "new")])
    assert counts() == [("Kestria", 3)]
    # The second write is stopped after it has removed the earlier files.
    monkeypatch.setattr(reports, "write_report", stops_before(2))
    with pytest.raises(OSError):
        merge_count_report_job(spark, report, [str(tmp_path / "new")])
    for part in Path(report).glob("*"):
        part.unlink()
    assert counts() == [("Kestria", 4)]
    # An ordinary job takes the place over again.
    monkeypatch.undo()
    count_report_job(spark, str(tmp_path / "new"), report)
    assert counts() == [("Kestria", 1)]


def test_only_like_sales_are_compared_with_new_ones(spark, lines_df):
    stored = sales_of(lines_df, line(), line(customer="", text=""), line("2"), line("3"))
    new = sales_of(lines_df, line(customer="", text=""), line("3"), line("4"))
    assert sorted((r.invoice_no, r.customer_id or "") for r in sales.stored_alike(spark, stored, new).collect()) == [("1", ""), ("3", "7")]
