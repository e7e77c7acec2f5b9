"""Plain-SQL statements (DuckDB dialect) of what the operators compute, one file per job.

Each file states a job's result in plain SQL over the tables registered as views under
their names; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``{name}.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
