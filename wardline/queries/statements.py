"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` are written for clarity, with standard window functions and pairwise
joins, and share no code with the Spark plans. The tests compare their results. In a statement,
the placeholder ``${name}`` expands to the contents of ``sql/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a statement and expand it into self-contained SQL over the input tables."""
    return expand_placeholders((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``${name}`` in ``sql`` with the named statement."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), sql.strip())
