"""Reference SQL queries that define the expected output of the jobs.

The queries live in each package's `sql` directory, use the DuckDB dialect and read the input tables.
They favour obvious correctness over performance, and the tests validate the Spark jobs against them.
"""

from functools import cache
from pathlib import Path
from string import Template


def list_definition_names() -> list[str]:
    return sorted(_files())


@cache
def sql_definition(name: str) -> str:
    """Return the SQL definition for `name`, with each `${other}` reference expanded to a subquery."""
    return expand_definitions(_files()[name].read_text(encoding="utf-8"))


def expand_definitions(statement: str) -> str:
    """Inline the definitions that `statement` references as subqueries."""
    template = Template(statement)
    return template.safe_substitute(
        {name: f"({sql_definition(name)})" for name in template.get_identifiers()}
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
