"""Plain SQL statements of what the jobs compute, for checking them with DuckDB.

Each statement is a file in a ``sql`` folder beside the jobs and reads the input tables by name. It may
build on others, which it lists in a line ``-- uses: a, b``.
"""

import re
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_PACKAGES = ("graphwake.plans", "graphwake.streaming")


def statement_names() -> set[str]:
    return set(_statement_files())


def statement(name: str) -> str:
    """The named statement, with all that it uses put before it as common table expressions."""
    definitions = ",\n".join(
        f"{used} AS (\n{_read_statement(used)})" for used in _resolve_dependencies(name)
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    used = re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses:(.*)$", _read_statement(name), re.MULTILINE)),
    )
    return list(
        dict.fromkeys(
            [
                *(
                    earlier
                    for other in used
                    for earlier in _resolve_dependencies(other)
                ),
                name,
            ]
        )
    )


def _read_statement(name: str) -> str:
    return _statement_files()[name].read_text(encoding="utf-8")


@cache
def _statement_files() -> dict[str, Traversable]:
    folders = (files(package) / "sql" for package in _SQL_PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for folder in folders
        for file in folder.iterdir()
    }
