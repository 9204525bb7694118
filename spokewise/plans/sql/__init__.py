"""Reference SQL for queries whose result can be stated over the source tables.

Each file computes one query's result in plain SQL over the source tables,
registered as views under their names.  The tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
