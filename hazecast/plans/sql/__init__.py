"""Reference implementations of the exact queries in plain DuckDB SQL over the input tables.

The statements use brute force, generating every pair and sorting entire groups, so they validate
the distributed plans independently. Shared views are defined in `_views.sql`.
"""

from importlib import resources

_SUFFIX = ".sql"


def names() -> list[str]:
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(_SUFFIX)
        for name in file_names
        if name.endswith(_SUFFIX) and name[0] != "_"
    )


def _read_sql(name: str) -> str:
    return (resources.files(__name__) / f"{name}{_SUFFIX}").read_text("utf-8")


def with_views(statement: str) -> str:
    """Prepend the shared views to a statement so that it is self-contained."""
    return f"{_read_sql('_views')}SELECT * FROM (\n{statement})"


def load_statement(name: str) -> str:
    return with_views(_read_sql(name))
