"""Reference SQL for the queries, over the landed tables registered as views.

Each ``<query>.sql`` file states in plain SQL what the query of the same name
returns; tests run it in an independent engine and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
