"""Reference SQL (DuckDB) that defines each job's expected output, as an independent check.

Each statement is a `sql/<name>.sql` file in its job's package. A first line such as
`-- uses: known_schools, mapped_codes` declares the statements that it reads as CTEs.
`${name}` inlines a whole statement instead, so that it sees tables shadowed by the enclosing query.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return name in _list_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for `name` over the source tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_render_body(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _render_body(name: str) -> str:
    template = Template(_list_sql_files()[name].read_text())
    return template.safe_substitute(
        {ref: build_statement(ref) for ref in template.get_identifiers()}
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    first_line = _list_sql_files()[name].read_text().partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    all_deps = [
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
