"""Reference SQL for the jobs, as DuckDB statements over the raw tables.

Each ``plans/sql/<job>.sql`` file states what one job returns, written
independently of the Spark code, with the raw tables registered as views
under their own names. The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("ledgerloom.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out


ORACLE_SQL: dict[str, str] = _load()
