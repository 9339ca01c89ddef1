"""Reference SQL by query name, for queries that have a SQL equivalent. No job depends on it."""

from importlib import import_module

from cartlode.queries.catalog import QUERIES

SQL: dict[str, str] = {
    name: statement
    for name, function in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{function.__module__}_sql"), name.upper(), None
        )
    )
}
