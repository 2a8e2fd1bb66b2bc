"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the named query's result over the input
tables registered as views under their own names. Tests compare the Spark
result with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
