"""Reference SQL definitions of the queries, used to validate their results with DuckDB.

Each ``sql/<name>.sql`` file is stored next to the code it describes and reads the input tables as views. It can
reference other definitions as tables by declaring them as dependencies in a comment::

    -- uses: tfidf_vocabulary, tfidf_weights
    -- uses: term_counts as waiting_terms with waiting_movies for movies

The second form substitutes one of a definition's inputs: here, ``waiting_movies`` is read in place of ``movies``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (\w+(?:, \w+)*)$", re.MULTILINE)
_USES_WITH_PATTERN = re.compile(
    r"^-- uses: (\w+) as (\w+) with (\w+) for (\w+)$", re.MULTILINE
)


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def names() -> frozenset[str]:
    """Return the names of all definitions, including shared ones."""
    return frozenset(_load_definitions())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    return _render_statement(name, {})


def _render_statement(name: str, ctes: dict[str, str]) -> str:
    _add_cte(name, ctes)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _load_definitions()[name]
    for dependency_list in _USES_PATTERN.findall(sql):
        for dependency in dependency_list.split(", "):
            _add_cte(dependency, ctes)
    for (
        dependency,
        alias,
        replacement_input,
        original_input,
    ) in _USES_WITH_PATTERN.findall(sql):
        _add_cte(replacement_input, ctes)
        ctes[alias] = _render_statement(
            dependency, {original_input: f"SELECT * FROM {replacement_input}"}
        )
    ctes[name] = sql
