"""Reference SQL for validating query results against a second engine.

Each `<name>.sql` is stored next to the code it describes and targets DuckDB, using views named
after the input tables. A `{{other}}` placeholder expands to the contents of `other.sql`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def load_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = _files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), sql)
