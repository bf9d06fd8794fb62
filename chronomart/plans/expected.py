"""Loads the DuckDB reference SQL that defines a query's expected result in tests."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS_DIR = Path(__file__).parent / "shared"


def load_expected_sql(query: Callable) -> str | None:
    """Load `<query name>.sql` from the directory of the query's module, or return None if it does not exist."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return load_sql(path) if path.exists() else None


def load_sql(path: Path) -> str:
    """Load a SQL file and prepend the `shared/` views it uses as CTEs, so it depends only on source tables."""
    sql = path.read_text(encoding="utf-8")
    # Materialize the CTEs because DuckDB 2.0 loses rows when it inlines a ranked view into a self-join.
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that `sql` references, directly or transitively, in dependency order."""
    views = {}
    for path in sorted(SHARED_VIEWS_DIR.glob("*.sql")):
        if re.search(rf"\b{path.stem}\b", sql):
            body = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(body) | {path.stem: body}
    return views
