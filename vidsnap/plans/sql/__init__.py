"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the input tables as views named after them and
is used by the test suite to check the Spark job on real tables.
"""

from __future__ import annotations

from importlib import resources


import re

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def load_sql(name: str) -> str:
    """The SQL of ``<name>.sql`` with ``{{part}}`` replaced by ``_part.sql``
    (shared sub-queries whose names start with an underscore)."""
    text = _read(f"{name}.sql")
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: _read(f"{m.group(1)}.sql").rstrip().rstrip(";"), text)
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
