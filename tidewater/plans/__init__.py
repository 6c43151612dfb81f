"""Jobs over the raw tables, one function ``name(spark, base_dir) -> DataFrame`` each.

Some jobs ship a DuckDB statement that states the same result over the same
tables (registered as views under their table names); ``reference_sql`` reads
it.  The statements document each result and serve as test oracles.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that ship a reference statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
