"""Reference SQL for the queries, for DuckDB over views named after the tables.

Each ``<query>.sql`` file states what one query returns.  Shared common table
expressions live in ``_<name>.sql`` files and are spliced in where a query
names them as ``@name@``.  Tests run these against DuckDB and compare with the
Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"@([a-z_]+)@")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise RecursionError("fragment nesting too deep")
    return _FRAGMENT.sub(lambda m: _expand(_read(f"_{m.group(1)}.sql").strip(), depth + 1), text)


def query_sql(name: str) -> str:
    """The expanded reference SQL of one query."""
    return _expand(_read(f"{name}.sql"))


def reference_sql() -> dict[str, str]:
    """Expanded reference SQL of every query that has one."""
    names = (entry.name for entry in resources.files(__package__).iterdir())
    return {n[:-4]: query_sql(n[:-4]) for n in sorted(names) if n.endswith(".sql") and not n.startswith("_")}
