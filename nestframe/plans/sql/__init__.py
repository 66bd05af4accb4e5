"""What each job returns, stated as plain SQL (DuckDB dialect) over the registry tables as views.

Each ``<job>.sql`` states in plain SQL what the job of the same name returns.
The test suite runs it with DuckDB over the same Parquet files and compares
the rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs stated in SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
