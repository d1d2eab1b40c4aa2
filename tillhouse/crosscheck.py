"""Reference SQL for cross-checking query results with DuckDB.

Each statement lives in the `sql` folder next to its query and reads the input tables by name. The
SQL is written for clarity, not speed. A statement can reference another with `{{name}}`.
"""

import re
from pathlib import Path

_SQL_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_sql_files() -> dict[str, Path]:
    """Return the path of every reference SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_sql(name: str) -> str:
    """Return the named statement with its references recursively inlined as subqueries."""
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return _SQL_REFERENCE_PATTERN.sub(
        lambda match: f"(\n{render_sql(match[1])})", template
    )
