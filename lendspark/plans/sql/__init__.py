"""DuckDB reference SQL of the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file in this folder computes the job's result over views
named after the raw tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
