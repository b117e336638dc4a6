"""Reference DuckDB SQL that defines each query's expected result. It is not written to scale.

A query's specification is `sql/<query name>.sql` in its package, and the tests compare their results. Shared views are
defined in `sql/views`; a view that reads `$input` is applied to another view with `name(other)`. The input tables must
be registered as views under their own names.
"""

import re
from pathlib import Path

import meteolake

_PACKAGE_DIR = Path(meteolake.__file__).parent
_VIEW_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)(?:\((\w+)\))?")


def _index_files_by_stem(pattern: str) -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob(pattern))}


def specification_names() -> list[str]:
    """Return the names of the queries that have a specification."""
    return list(_index_files_by_stem("*/sql/*.sql"))


def specification_sql(query_name: str) -> str:
    """Return a query's specification as a single SQL statement."""
    return with_views(
        _index_files_by_stem("*/sql/*.sql")[query_name].read_text(encoding="utf-8")
    )


def with_views(query: str) -> str:
    """Return `query` with the shared views it references prepended as CTEs."""
    view_paths = _index_files_by_stem("*/sql/views/*.sql")
    ctes = {}

    def resolve_view(match: re.Match) -> str:
        keyword, name, input_view = match.groups()
        if name not in view_paths:
            return match[0]
        alias = f"{name}_of_{input_view}" if input_view else name
        if alias not in ctes:
            ctes[alias] = _VIEW_REFERENCE_PATTERN.sub(
                resolve_view,
                view_paths[name]
                .read_text(encoding="utf-8")
                .replace("$input", input_view or ""),
            )
        return f"{keyword} {alias}"

    body = _VIEW_REFERENCE_PATTERN.sub(resolve_view, query)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{definition})"
        for alias, definition in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)" if ctes else body
