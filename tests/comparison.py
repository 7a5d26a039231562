"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb

TABLES = ("retail_lines", "retail_records", "retail_feed")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", value + 0.0)
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None):
        return value.replace(tzinfo=None)
    return value


_SUMMARY = re.compile(r"^Min: (\S+), Max: (\S+), Avg: (\S+)$")


def _summary_close(a: str, b: str) -> bool:
    """Summary texts equal, except a mean one cent apart (a half-cent tie)."""
    ma, mb = _SUMMARY.match(a), _SUMMARY.match(b)
    if not (ma and mb) or ma.group(1, 2) != mb.group(1, 2):
        return False
    try:
        return abs(float(ma.group(3)) - float(mb.group(3))) <= 0.0100001
    except ValueError:
        return False


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("num",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, str) and isinstance(b, str) and a != b:
        return _summary_close(a, b)
    return a == b


def compare_rows(actual: list[tuple], expected: list[tuple]) -> list[str]:
    """Multiset comparison with a float tolerance; returns problems found."""
    problems: list[str] = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != expected {len(expected)}")
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    exact_a, exact_e = Counter(a), Counter(e)
    only_a = list((exact_a - exact_e).elements())
    only_e = list((exact_e - exact_a).elements())
    # pair up rows that differ only by float rounding
    unmatched_e = list(only_e)
    for row in only_a:
        for i, other in enumerate(unmatched_e):
            if len(row) == len(other) and all(_close(x, y) for x, y in zip(row, other)):
                unmatched_e.pop(i)
                break
        else:
            problems.append(f"unexpected row {row!r}")
            if len(problems) > 10:
                return problems
    for row in unmatched_e[:10]:
        problems.append(f"missing row {row!r}")
    return problems
