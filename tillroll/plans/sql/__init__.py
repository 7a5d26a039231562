"""DuckDB SQL stating what each summary returns, used to test the Spark plans.

Each ``<name>.sql`` file is one self-contained query over the tables
``retail_lines``, ``retail_records`` and ``retail_feed`` registered as views
under those names.  The SQL spells out the same rules as the Spark code
(split at every comma, strip U+0000..U+0020, Java's double grammar, valid
prices ``>= 0`` and not NaN), independently, so the two can be compared.
Analyses of sale lines read them from the view ``sale_lines``, whose SQL is in
``sale_lines.sql``; ``load`` puts the two together.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent
SALE_LINES = "sale_lines"


def load(name: str) -> str:
    """The text of ``<name>.sql``, preceded by the SQL of the sale lines where it reads them."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if name == SALE_LINES or SALE_LINES not in text:
        return text
    return f"WITH {SALE_LINES} AS MATERIALIZED (\n{load(SALE_LINES)})\nSELECT * FROM (\n{text})"


def names() -> list[str]:
    """Names of all SQL files, without the extension."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
