"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` computes the result of the query ``NAME`` over views named
after the input tables.  They are a second, independent statement of the
semantics, used to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
