"""DuckDB reference queries that independently compute each job's expected output.

Each query is named after its job, lives in the adjacent ``sql`` directory, and reads the landed
tables as views. ``jobs/sql/_cleaned_tables.sql`` defines the cleaned tables that they share.
"""

from __future__ import annotations

from importlib.resources import files

_PACKAGES = ("coverbook.jobs", "coverbook.streaming")


def with_cleaned_tables(query: str) -> str:
    """Prepend the cleaned table definitions so a query can run against the landed tables."""
    common_sql = (files("coverbook.jobs") / "sql" / "_cleaned_tables.sql").read_text(
        "utf-8"
    )
    return f"{common_sql}SELECT * FROM (\n{query}\n)"


def load_sql_statements() -> dict[str, str]:
    """Load the complete SQL statements, keyed by job name."""
    return {
        path.name.removesuffix(".sql"): with_cleaned_tables(path.read_text("utf-8"))
        for package in _PACKAGES
        for path in sorted((files(package) / "sql").iterdir(), key=str)
        if not path.name.startswith("_")
    }
