"""Reference SQL definitions of the job outputs.

Each package keeps them in its `sql` directory, written for DuckDB over views named after the source
tables. They are not tuned for scale; the tests validate the Spark jobs against them.
A file declares its dependencies with a line such as `-- uses: first, second`.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Add the transitive dependencies of `sql` to `resolved` in topological order."""
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for name in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                if name not in resolved:
                    body = _find_sql_files()[name].read_text(encoding="utf-8")
                    _collect_dependencies(body, resolved)[name] = body
    return resolved


def inline_dependencies(sql: str) -> str:
    """Return `sql` as a single statement with its dependencies inlined as CTEs."""
    ctes = [
        f"{name} AS (\n{body})" for name, body in _collect_dependencies(sql, {}).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def definition(name: str) -> str:
    """Return the runnable SQL definition of the job called `name`."""
    return inline_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Estimates and models can't be defined in SQL."""
    return name in _find_sql_files()
