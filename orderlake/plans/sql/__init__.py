"""Reference SQL (DuckDB dialect) stating what the reports return.

Each ``NAME.sql`` file computes the report ``NAME`` over the lake's tables
registered as views under their table names; ``{silver}`` in a file stands for
the common table expressions of ``silver_rows.sql`` (``units``: every purchase
unit typed; ``silver``: the rows silver keeps). Tests compare each report with
its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    if "{silver}" in text:
        text = text.replace("{silver}", (_HERE / "silver_rows.sql").read_text().strip())
    return text


def queries() -> dict[str, str]:
    """Every report with reference SQL, by name."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "silver_rows"}
