"""Parsing, validation and the agreement between the two record paths."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from export_samples import DIRTY, HEADER
from tillroll.functions.fields import FIELD_NAMES, split_fields_quoted
from tillroll.operators import (
    classify_lines,
    drop_header_rows,
    drop_short_records,
    export_records,
    parse_records,
    valid_records,
)


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy("line_id").collect()]


def test_parse_records_counts_and_fields(lines_df):
    df = lines_df(["a,b,,", "", ",,,", "1,2,3,4,5,6,7,8,9", "x"])
    got = rows(parse_records(df), "field_count", "invoice_no", "country")
    assert got == [(2, "a", None), (0, None, None), (0, None, None), (9, "1", "8"), (1, "x", None)]


def test_parse_records_keeps_fields_untrimmed(lines_df):
    df = lines_df(["1,A, d ,1,2, 3.0 ,7,\tKestria "])
    got = parse_records(df).select(*FIELD_NAMES).first()
    assert got.unit_price == " 3.0 " and got.country == "\tKestria " and got.description == " d "


def test_quoted_split(lines_df):
    df = lines_df(
        [
            '1,A,"MUG, RED",3,1/4/2023 8:26,1.25,777,Kestria',
            '1,A,"say ""hi""",3,d,2,7,Kestria',
            '1,A,"open,3,d,2,7,Kestria',
            "1,A,plain,3,d,2,7,Kestria",
            '"",""',
        ]
    )
    got = rows(parse_records(df, quoted=True), "field_count", "description", "unit_price", "country")
    assert got == [
        (8, "MUG, RED", "1.25", "Kestria"),
        (8, 'say "hi"', "2", "Kestria"),
        (0, None, None, None),
        (8, "plain", "2", "Kestria"),
        (0, None, None, None),
    ]


def test_quoted_and_plain_agree_without_quotes(lines_df):
    lines = [line for line in DIRTY if '"' not in line]
    df = lines_df(lines)
    cols = ["line_id", "field_count", *FIELD_NAMES]
    assert rows(parse_records(df), *cols) == rows(parse_records(df, quoted=True), *cols)


field_text = st.one_of(
    st.text(alphabet=st.sampled_from(list('ab ,"\t')), max_size=6), st.just("InvoiceNo")
)
line_text = st.lists(field_text, max_size=11).map(",".join)


@settings(max_examples=12, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=30))
def test_export_records_equals_parse_then_filters(spark, lines):
    # Random made-up lines: the fused path must match the step-by-step path.
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    for quoted in (False, True):
        fused = rows(export_records(df, quoted=quoted), "line_id", *FIELD_NAMES)
        stepwise = parse_records(df, quoted=quoted).transform(drop_short_records).transform(drop_header_rows)
        assert fused == rows(stepwise, "line_id", *FIELD_NAMES)


def test_reasons_in_order(lines_df):
    df = lines_df(
        [
            "1,A,B,1,d,2.0,7",  # short
            HEADER,  # header
            "InvoiceNo,A,B,1,d,abc,7,",  # short after trailing empty field removal
            "InvoiceNo,A,B,1,d,abc,7, ",  # header before malformed price
            "1,A,B,1,d,abc,7, ",  # malformed before blank country
            "1,A,B,1,d,2.0,7,\t",  # blank country
            "1,A,B,1,d,-Infinity,7,X",  # negative
            "1,A,B,1,d,-0.0,7,X",  # accepted: -0.0 is not negative
            "1,A,B,1,d,NaN,7,X",  # nan
            "1,A,B,1,d,2,7,X",  # accepted
        ]
    )
    got = [r.reason for r in classify_lines(df).orderBy("line_id").collect()]
    assert got == [
        "short",
        "header",
        "short",
        "header",
        "malformed_price",
        "blank_country",
        "negative_price",
        "accepted",
        "nan_price",
        "accepted",
    ]


def test_valid_records_keep_invalid_prices_as_null(lines_df):
    df = lines_df(["1,A,B,1,d,-2,7,X", "2,A,B,1,d,abc,7,X", "3,A,B,1,d,0x1p3,7, X ", "4,A,B,1,d,1,7, "])
    got = rows(valid_records(df), "line_id", "country", "price")
    assert got == [(1, "X", None), (2, "X", None), (3, "X", 8.0)]


def test_parse_records_drops_nothing(spark, data_dir):
    from tillroll.sources.tables import read_retail_lines

    lines = read_retail_lines(spark, str(data_dir / "sf0.001"))
    parsed = parse_records(lines)
    assert parsed.count() == lines.count()
    assert parsed.where(F.col("field_count").isNull()).count() == 0


price_text = st.sampled_from(["1", " 2.5 ", "-3", "NaN", "abc", "", "0x1p3", "-0.0", "inf", "\t4"])
country_text = st.sampled_from(["Kestria", " Kestria", "", " ", "\tX\x00", "InvoiceNo", '"a'])
shaped_line = st.tuples(field_text, price_text, country_text, st.integers(0, 3)).map(
    lambda t: ",".join([t[0], "s", "d", "1", "date", t[1], "c", t[2]] + [""] * t[3])
)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(line_text, shaped_line), min_size=1, max_size=30))
def test_keyed_projection_agrees_with_filter_steps(spark, lines):
    # Random made-up lines: one-projection keys and prices against the filter chain.
    from tillroll.operators import cast_price, clean_key, keep_valid_prices
    from tillroll.operators.keyed import keyed_lines

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    for quoted in (False, True):
        keyed = keyed_lines(df, "country", quoted, keep=("line_id",))
        got_keys = rows(keyed.where(F.col("country").isNotNull()), "line_id", "country")
        steps = export_records(df, quoted=quoted).transform(clean_key, "country")
        assert got_keys == rows(steps, "line_id", "country")
        got_prices = rows(keyed.where(F.col("price").isNotNull()), "line_id", "price")
        valid = steps.transform(cast_price).transform(keep_valid_prices)
        assert got_prices == rows(valid, "line_id", "price")


def test_quoted_split_handles_very_long_lines(lines_df):
    # Made-up junk lines: many fields, many escaped quotes, an open quote.
    df = lines_df(
        [
            '"x",' + ",".join(["ab"] * 50000),
            '"' + 'a""' * 50000 + 'b",x',
            '"open' + ",ab" * 50000,
        ]
    )
    got = rows(parse_records(df, quoted=True), "field_count")
    assert got == [(50001,), (2,), (0,)]


csv_field = st.text(alphabet=st.sampled_from(list('ab ,"\t')), max_size=5)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(csv_field, min_size=1, max_size=10), min_size=1, max_size=20))
def test_quoted_split_matches_python_csv(spark, records):
    # Random made-up records written as CSV; splitting must give the fields back.
    import csv
    import io

    lines = []
    for fields in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    got = [r.f for r in df.select("line_id", split_fields_quoted(F.col("line")).alias("f")).orderBy("line_id").collect()]
    for line, fields in zip(lines, got):
        expected = next(csv.reader([line]))
        while expected and expected[-1] == "":
            expected.pop()
        assert fields == expected, line


@settings(max_examples=15, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=30))
def test_plain_split_matches_split_at_every_comma(spark, lines):
    # Random made-up lines against a direct split in Python.
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    got = rows(parse_records(df), "line_id", "field_count", *FIELD_NAMES)
    for line, row in zip(lines, got):
        parts = line.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        padded = parts[:8] + [None] * (8 - min(len(parts), 8))
        assert row == (row[0], len(parts), *padded), line
