"""Reference implementations of the queries in DuckDB SQL, over views of the input tables.

These statements are written for readability and result validation, not for scale. Each file is
named after the query it implements and may select from other statements, including those in
``steps``.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources
from importlib.resources.abc import Traversable


def _load_statements(directory: Traversable) -> dict[str, str]:
    files = sorted(directory.iterdir(), key=lambda file: file.name)
    return {
        file.name[:-4]: file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


_QUERIES = _load_statements(resources.files(__name__))
_ALL_STATEMENTS = {**_QUERIES, **_load_statements(resources.files(__name__) / "steps")}

SQL_QUERY_NAMES = tuple(_QUERIES)


def build_statement(name: str) -> str:
    """Build a single SQL statement for a query, with its transitive dependencies as CTEs."""
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", _ALL_STATEMENTS[current])
        deps[current] = [source for source in sources if source in _ALL_STATEMENTS]
        pending.extend(source for source in deps[current] if source not in deps)
    ctes = (
        f"{cte} AS (\n{_ALL_STATEMENTS[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
