"""DataFrame -> DataFrame operators over claims, reversals and the pharmacy directory.

``sql/`` holds, for many queries, the same result stated as plain SQL over tables
named after the inputs (``claim_records``, ``claim_reversals``,
``pharmacy_directory``, ``metric_reports``, ``batch_totals``). The SQL is a
specification used to test the Spark operators, not a second implementation.
"""

from __future__ import annotations

from importlib import resources


def result_sql(query: str) -> str:
    """The SQL statement of ``query``'s result."""
    return resources.files(__name__).joinpath("sql", f"{query}.sql").read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    """Queries that have a SQL statement."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
