"""Reference SQL for the job results, run in DuckDB against views named after the source tables.

The statements favor simplicity over scalability so that they validate the Spark plans independently.
A ``${name}`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def statement_files() -> dict[str, Path]:
    """Map statement names to their SQL files. A statement is named after its corresponding query, if any."""
    return {
        path.stem: path for path in Path(__file__).parent.parent.glob("**/sql/*.sql")
    }


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its subquery placeholders."""
    template = Template(statement_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery_name: f"(\n{load_sql(subquery_name)})"
            for subquery_name in template.get_identifiers()
        }
    )
