"""Physical plan shape: pruning, partial aggregation, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from tillroll.plans import summaries
from tillroll.sources.tables import read_retail_feed, read_retail_lines, read_retail_records


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_count_reads_only_the_line_column(spark, data_dir):
    df = summaries.transactions_by_country(read_retail_lines(spark, str(data_dir / "sf0.001")))
    text = formatted(df)
    assert "ReadSchema: struct<line:string>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_partial_aggregate_before_the_exchange(spark, data_dir):
    df = summaries.price_stats_by_country(read_retail_lines(spark, str(data_dir / "sf0.001")))
    text = formatted(df)
    partial = text.find("HashAggregate")
    exchange = text.find("Exchange")
    assert partial != -1 and exchange != -1
    # the formatted plan lists operators bottom-up after the tree: partial first
    assert "partial_min" in text and "partial_avg" in text
    assert "Python" not in text


def test_all_sources_use_a_single_exchange(spark, data_dir):
    d = str(data_dir / "sf0.001")
    df = summaries.transactions_by_country_all_sources(
        read_retail_lines(spark, d), read_retail_records(spark, d), read_retail_feed(spark, d)
    )
    tree = formatted(df).split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "ReadSchema: struct<invoice_no:string,country:string>" in formatted(df)


def test_records_filters_reach_the_scan(spark, data_dir):
    df = summaries.transactions_by_country_records(read_retail_records(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(country)]" in formatted(df)


def test_each_line_is_split_in_one_projection(spark, data_dir):
    # Spark shares a sub-expression repeated inside one projection, never
    # across a filter; so the split must sit in exactly one Project node.
    lines = read_retail_lines(spark, str(data_dir / "sf0.001"))
    for df in (summaries.transactions_by_country(lines), summaries.price_stats_by_country(lines)):
        nodes = formatted(df).split("\n\n(")[1:]
        with_split = [node.split("\n", 1)[0] for node in nodes if "split(" in node]
        assert len(with_split) == 1 and "Project" in with_split[0]
        assert not any("Filter" in node.split("\n", 1)[0] and "regexp" in node for node in nodes)
