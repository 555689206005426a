"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``<job>.sql`` is named after the job it describes and reads the raw feeds as views of the
same names.  Files starting with ``_`` hold shared common-table-expression lists; a line
``-- @include _name`` is replaced by that file's text.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """Text of ``<name>.sql`` with its includes expanded."""
    out = []
    for line in _text(name).splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @include "):
            out.append(load(stripped[len("-- @include ") :].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
