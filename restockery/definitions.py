"""Reference SQL definitions of the queries, used as documentation and for cross-checking in DuckDB.

Each package keeps them in its ``sql`` directory. They read the input tables by name, and ``${name}``
references another definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_sql_references(statement: str) -> str:
    """Replace every ``${name}`` in ``statement`` with that definition as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )


def load_sql_definition(name: str) -> str:
    """Load the SQL definition called ``name`` with all references expanded."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))
