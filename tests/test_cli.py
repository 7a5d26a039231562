"""The command line: success, failure and usage errors."""

from __future__ import annotations

import pytest

from export_samples import CLEAN
from tillroll import cli


def test_count_then_price_report(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "export.csv").write_text("\n".join(CLEAN) + "\n")
    assert cli.main(["count-by-country", str(src), str(tmp_path / "counts")]) == 0
    assert cli.main(["price-stats", str(src), str(tmp_path / "stats"), str(tmp_path / "rej")]) == 0
    # the price report refuses to overwrite
    assert cli.main(["price-stats", str(src), str(tmp_path / "stats"), str(tmp_path / "rej2")]) == 1


def test_land_into_source_fails(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "export.csv").write_text("\n".join(CLEAN) + "\n")
    assert cli.main(["land", str(src), str(src / "copy")]) == 1


def test_usage_error_exits_two():
    with pytest.raises(SystemExit) as err:
        cli.main(["count-by-country"])
    assert err.value.code == 2
