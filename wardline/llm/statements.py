"""Reference implementations of selected corpus reports in plain DuckDB SQL, used by the tests."""

from importlib.resources import files


def get_statement(query_name: str) -> str:
    """Return the reference SQL for the function ``query_name`` in :mod:`wardline.llm.queries`."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
