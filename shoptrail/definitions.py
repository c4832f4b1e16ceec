"""Reference implementations of the queries in DuckDB SQL.

Each definition is a ``NAME.sql`` file next to the corresponding code. Definitions favour clarity
over scalability, and the tests compare Spark results against them. ``{{OTHER}}`` includes the
contents of ``OTHER.sql``, so shared steps such as decoding are defined only once.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` with all includes expanded. It expects views named after the datasets."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{get_sql_definition(match[1])}", sql
    )
