"""DuckDB SQL equivalents of the queries, written against the raw tables.

A ``.sql`` file declares its dependencies in a ``-- uses:`` line, each as ``name`` or as
``name AS alias``.
"""

from collections.abc import Iterator
from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


@cache
def _texts() -> dict[str, str]:
    subdirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return name in _texts()


def build_statement(name: str) -> str:
    """Build a single SQL statement for ``name``, with its dependencies inlined as CTEs."""
    ctes = [
        f"{alias} AS (\n{_texts()[dependency]})"
        for alias, dependency in dict(_resolve_dependencies(name)).items()
    ]
    ctes.append(f"result AS (\n{_texts()[name]})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _resolve_dependencies(name: str) -> Iterator[tuple[str, str]]:
    """Yield ``(alias, name)`` for each transitive dependency, in topological order."""
    for line in _texts()[name].splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for entry in line.removeprefix(_USES_DIRECTIVE).split(","):
                tokens = entry.split()
                yield from _resolve_dependencies(tokens[0])
                yield tokens[-1], tokens[0]
