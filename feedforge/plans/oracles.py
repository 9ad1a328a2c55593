"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in ``sql/`` is named for what it computes and reads the stored
tables as views under their table names.  The tests compare the Spark jobs
with these statements; they are never run by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files("feedforge.plans").joinpath("sql", name).read_text(encoding="utf-8")
