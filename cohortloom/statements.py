"""Reference SQL defining what each query returns with its default parameters.

Each statement is in the ``sql`` folder next to its query and is written for DuckDB, over views
named after the input tables. The statements specify results without regard to scalability, and the
tests validate the Spark jobs against them. A ``$name`` placeholder refers to the statement of that
name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement, inlining the statements it references as subqueries."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    template = Template(sql)
    return template.substitute(
        {n: f"(\n{load_statement(n)})" for n in template.get_identifiers()}
    )


def has_statement(name: str) -> bool:
    return name in _SQL_FILES
