"""DuckDB reference implementations of the queries, for tests to compare against.

`sql/<query>.sql` implements one query as simply as possible, with no regard for scale. A first line
`-- uses: a, b` declares dependencies, from `sql/` or `sql/parts/`, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def exists(name: str) -> bool:
    """Return whether a query has reference SQL."""
    return (_SQL_DIR / f"{name}.sql").exists()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the standard tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / ("" if exists(name) else "parts") / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    ctes = {}
    if uses_match := re.match(r"-- uses: (.*)", sql):
        for dependency in uses_match[1].split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: sql}
