"""Product analyses, the merged sales table and checks across sources, on invoice lines made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from test_plans import formatted
from test_sales import line, sales_of
from tillroll.plans import products, reconciliation, sales


def test_prices_become_periods(lines_df):
    days = [("1/1", "2"), ("1/1", "3"), ("1/1", "3"), ("1/4", "3"), ("1/6", "5"), ("1/6", "4"), ("1/9", "3")]
    rows = sales_of(lines_df, *[line(date=f"{day}/2023 9:00", price=price) for day, price in days], line("C1", date="1/7/2023 9:00", price="9"))
    found = [tuple(r) for r in products.price_history_by_product(rows).orderBy("valid_from").collect()]
    january = [date(2023, 1, day) for day in range(1, 32)]
    assert found == [
        ("A", Decimal("3.00"), january[0], january[4], 2),
        ("A", Decimal("4.00"), january[5], january[7], 1),
        ("A", Decimal("3.00"), january[8], None, 1),
    ]
    assert products.price_history_by_product(rows.limit(0)).count() == 0


def test_recommendations_leave_out_what_was_bought(spark, lines_df):
    baskets = {"1": "AB", "2": "AB", "3": "AC", "4": "A", "5": "BC"}
    customers = {"1": "7", "2": "8", "3": "", "4": "9", "5": "9"}
    rows = sales_of(lines_df, *[line(invoice, product, customer=customers[invoice]) for invoice, basket in baskets.items() for product in basket])
    found = products.product_recommendations_by_customer(spark, rows)
    # Customer 9 bought everything. For 7 and 8, B suggests C more often than A does.
    assert {tuple(r) for r in found.collect()} == {(c, 1, "C", "B", 1 / 3) for c in "78"}


@pytest.mark.parametrize("first_partners", [1, 40])
def test_recommendations_equal_a_direct_calculation(spark, lines_df, monkeypatch, first_partners):
    monkeypatch.setattr(products, "FIRST_PARTNERS", first_partners)
    random.seed(4)
    codes = "ABCDEFGHIJKLMNOPQRST"
    baskets = {str(n): set(random.choices(codes, weights=range(1, 21), k=random.randint(1, 5))) for n in range(60)}
    customers = {invoice: random.choice(["", *"123456789"]) for invoice in baskets}
    rows = sales_of(lines_df, *[line(invoice, product, customer=customers[invoice]) for invoice, basket in baskets.items() for product in basket])
    found = products.product_recommendations_by_customer(spark, rows, most=3)

    expected = set()
    for customer in "123456789":
        owned = set().union(*(basket for invoice, basket in baskets.items() if customers[invoice] == customer))
        best = []
        for new in set(codes) - owned:
            shared = {a: sum({a, new} <= basket for basket in baskets.values()) for a in owned}
            reasons = [(-n / sum(a in basket for basket in baskets.values()), a) for a, n in shared.items() if n]
            best += [(min(reasons)[0], new, min(reasons)[1])] if reasons else []
        expected |= {(customer, rank, new, because, -less) for rank, (less, new, because) in enumerate(sorted(best)[:3], 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_suggestions_are_reduced_where_they_are_made(spark, lines_df):
    rows = sales_of(lines_df, *[line(invoice, product) for invoice in "12" for product in "ABC"])
    tree = formatted(products.product_recommendations_by_customer(spark, rows)).split("\n\n")[0]
    assert "Exchange" not in tree.split("Join")[0]


def test_stock_levels_equal_a_direct_calculation(spark, lines_df, tmp_path):
    random.seed(3)
    first, days = date(2023, 1, 1), 200
    sold = [(random.choice("AAAB"), first + timedelta(random.randrange(days)), random.randint(1, 9)) for _ in range(300)]
    sold += [("A", first, 1), ("A", first + timedelta(days - 1), 1), ("new", first + timedelta(days - 3), 5)]
    rows = sales_of(lines_df, *[line(product=p, quantity=str(n), date=f"{day.month}/{day.day}/{day.year} 9:00") for p, day, n in sold])

    units: Counter = Counter()
    for product, day, n in sold:
        units[product, (first + timedelta(days - 1) - day).days // 7] += n

    def level(product, weeks):
        demand = sorted(units[product, week] for week in weeks)
        return next(stock for stock in demand if sum(n <= stock for n in demand) * 10 >= 9 * len(demand))

    weeks = range((days - 1) // 7 + 1)
    result = products.stock_levels_by_product(spark, rows, str(tmp_path / "stock"))
    assert {tuple(r) for r in result.tested.collect()} == {(p, 8 - ago, level(p, weeks[8:]), units[p, ago]) for p in "AB" for ago in range(8)}
    assert {tuple(r) for r in result.advised.collect()} == {(p, level(p, weeks)) for p in ("A", "B", "new")}
    costs = result.costs.first()
    assert costs.nothing == 9 * sum(units[p, ago] for p in "AB" for ago in range(8))
    assert costs.learned == sum(max(9 * (units[p, a] - level(p, weeks[8:])), level(p, weeks[8:]) - units[p, a]) for p in "AB" for a in range(8))
    assert products.stock_levels_by_product(spark, rows.limit(0), str(tmp_path / "none")).tested.count() == 0


def test_stock_levels_cost_less_than_simple_ones(spark, data_dir, tmp_path):
    from tillroll.operators.sales import sale_lines
    from tillroll.sources import read_retail_lines

    rows = sale_lines(read_retail_lines(spark, str(data_dir / "sf0.01")))
    costs = products.stock_levels_by_product(spark, rows, str(tmp_path / "stock")).costs.first()
    assert costs.learned <= min(costs.nothing, costs.average)


def test_merging_feed_lines_again_changes_nothing(spark, lines_df, tmp_path):
    table, merged, quarantine = (str(tmp_path / name) for name in ("sales", "merged", "feed-quarantine"))
    sales.write_sales_table(lines_df([line(), line(), line("2", date="3/1/2023 8:00")]), table, table + "-quarantine")
    sales.start_merged_sales(spark, table, merged)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "merged" / "invoice_month=2023-03").iterdir()}

    arrived = [line(), line("3"), "broken", line("3"), line("4", customer="", text=""), line("5", date="2/1/2023 8:00"), line("4", customer="", text="")]
    feed = spark.createDataFrame(list(enumerate(arrived)), "feed_offset long, line string")
    for stretch in ("feed_offset < 3", "feed_offset >= 3", "feed_offset < 5", "true"):
        sales.merge_feed_lines(spark, feed.where(stretch), merged, quarantine)
    found = sales.read_merged_sales(spark, merged)
    assert sorted((r.source, r.source_id) for r in found.collect()) == [("export", 1), ("export", 2), ("export", 3), ("feed", 1), ("feed", 4), ("feed", 5)]
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [(2, "broken")]
    assert untouched == {p: p.stat().st_mtime_ns for p in (tmp_path / "merged" / "invoice_month=2023-03").iterdir()}


def test_gaps_are_found_within_and_between_ranges(spark, lines_df):
    numbers = [n for n in range(1, 3000) if n % 97 and not 500 <= n < 900]
    lines = lines_df([f"{'C' if n % 2 else ' 0'}{n},x" for n in numbers] + ["", "C", "CC5", "97x", "1" * 19])
    records = spark.createDataFrame([("970",), ("InvoiceNo",)], "invoice_no string")
    feed = spark.createDataFrame([(1, "3005")], "feed_offset long, line string")
    found = reconciliation.missing_invoice_numbers(spark, lines, records, feed).collect()
    known = {*numbers, 970, 3005}
    missing = [n for r in found for n in range(r.first_missing, r.last_missing + 1)]
    assert sorted(missing) == [n for n in range(1, 3005) if n not in known]
    assert all(r.missing_count == r.last_missing - r.first_missing + 1 and {r.first_missing - 1, r.last_missing + 1} <= known for r in found)
    assert reconciliation.missing_invoice_numbers(spark, lines.limit(0), records.limit(0), feed.limit(0)).count() == 0


def test_spellings_share_the_most_frequent_name(spark, lines_df):
    lines = lines_df([line(country=c) for c in ("Valdoria", "Valdoria", "valdoria", "\u00a0Valdoria", "\u3000", "Val doria", "ÆRHOLM")])
    records = spark.createDataFrame([("1", "Ærholm", "2")], "invoice_no string, country string, unit_price string")
    found = {tuple(r) for r in reconciliation.country_spellings(lines, records, lines.limit(0)).collect()}
    assert found == {
        ("Valdoria", "Valdoria", 2),
        ("valdoria", "Valdoria", 1),
        ("\u00a0Valdoria", "Valdoria", 1),
        ("Val doria", "Val doria", 1),
        ("ÆRHOLM", "ÆRHOLM", 1),
        ("Ærholm", "ÆRHOLM", 1),
    }
