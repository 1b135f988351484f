"""Reference DuckDB SQL defining the expected query results. The tests compare each query with its reference.

The statements live in the ``sql`` directory next to the query's code and favour clarity over performance.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Load a SQL statement by name, recursively expanding each ``{{other}}`` reference into a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
