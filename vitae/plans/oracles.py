"""DuckDB SQL stating what jobs return, for checking the Spark jobs.

Each ``<job>.sql`` file sits beside the operator module that computes it and
reads the tables as views named after them. Jobs whose result SQL cannot
state (streams, writers, approximate results) have no file.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("vitae.operators", "vitae.plans", "vitae.sources")


def oracle_queries() -> dict[str, str]:
    found = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return found
