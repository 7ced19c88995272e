"""Jobs: each function takes ``(spark, data_root)``, reads the tables it needs
from that folder and returns the result DataFrame (lazy where it can be).

``sql/`` holds reference SQL (DuckDB dialect, tables as views under their
names) stating what several jobs return; tests compare the jobs with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a job, by job name."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
