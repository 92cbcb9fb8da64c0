"""Independent reference implementations of the queries in DuckDB SQL, over views named after the tables.

Each ``.sql`` file is named after the result it computes. A ``{{name}}`` placeholder inlines another file as a
subquery, so shared logic is defined once. The tests compare every query with its reference statement.
"""

import re
from importlib.resources import files


def duckdb_statements() -> dict[str, str]:
    """Return all SQL statements by name, with placeholders expanded recursively."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_sql(match[1])})",
            templates[name],
        )

    return {name: render_sql(name) for name in sorted(templates)}
