"""Reference implementations of the plans in DuckDB SQL over the raw tables.

These queries favour simplicity over scalability, joining every pair and ranking every row.
The tests compare the output of the Spark plans against them.
"""

from importlib import resources

_SHARED_SQL_NAME = "_shared"


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    stems = {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}
    return sorted(stems - {_SHARED_SQL_NAME})


def statement(name: str) -> str:
    """Return the named plan's reference query, including the shared CTEs."""
    return with_shared_ctes(_read_sql(name))


def with_shared_ctes(query: str) -> str:
    """Prepend the common table expressions in ``_shared.sql`` to a query."""
    return f"{_read_sql(_SHARED_SQL_NAME)}SELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
