"""Load the reference DuckDB SQL that defines a job's output from the ``.sql`` file beside it."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists. Estimates and fitted models cannot have one."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load a query over views named after the tables, expanding each ``${other}`` as a subquery."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
