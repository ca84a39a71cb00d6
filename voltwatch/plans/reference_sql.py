"""Reference SQL of the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the Spark job of that
name, written independently in portable SQL over the input tables (registered
under their table names). The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    folder = resources.files("voltwatch.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
