"""Whole jobs, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds the stored tables as ``<name>.parquet``.  Where a job has a
reference SQL statement (for DuckDB over the same tables) it lives in
``plans/sql/<job>.sql`` and is loaded with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a job, or raise ``FileNotFoundError``."""
    return resources.files("churnwise.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("churnwise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
