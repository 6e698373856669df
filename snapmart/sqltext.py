"""Reference SQL for the queries, in DuckDB's dialect.

Each package keeps its queries in its ``sql`` folder. They favor simplicity over
scalability, and the tests validate the Spark jobs against them. A file declares its
dependencies on other files in a comment line: ``-- uses: first, second``.
"""

from functools import cache
from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _read_sql_files() -> dict[str, str]:
    folders = (package / "sql" for package in resources.files(__package__).iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    dependencies = []
    for line in _read_sql_files()[name].splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for dep in line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split():
                dependencies += [*_resolve_dependencies(dep), dep]
    return list(dict.fromkeys(dependencies))


def has_statement(name: str) -> bool:
    """Return whether the named query has a SQL definition."""
    return name in _read_sql_files()


def statement(name: str) -> str:
    """Build a self-contained statement over the input tables, inlining dependencies as CTEs."""
    ctes = [
        f"{dep} AS (\n{_read_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    ]
    if not ctes:
        return _read_sql_files()[name]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_read_sql_files()[name]})"
