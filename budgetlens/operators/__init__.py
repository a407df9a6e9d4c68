"""Reports over the fact table and the error logs.

Next to the modules, ``<report>.sql`` files hold DuckDB SQL that computes
what the report of that name returns, over the tables registered as views
under their own names; the test suite compares each report with it.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Map of report name to its DuckDB reference SQL."""
    here = Path(__file__).resolve().parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
