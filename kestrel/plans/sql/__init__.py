"""Reference SQL (DuckDB dialect) stating what a job returns.

Each ``<job>.sql`` file reads the stored tables as views under their own names and
returns the job's result.  Tests run the job on Spark and the file on DuckDB over
the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
