"""Reference SQL that defines the expected output of the exact jobs.

The queries use the DuckDB dialect and favour clarity over speed, so they compare all pairs by brute
force. The tests validate the Spark jobs against them.
"""

from importlib.resources import files


def _read_sql(package: str, name: str) -> str:
    return (files("reelrank") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_sql_definition(name: str, package: str = "plans") -> str:
    """Load a reference query over a data directory's tables, prepending the shared definitions."""
    return f"{_read_sql('plans', 'shared_terms')}\nSELECT * FROM (\n{_read_sql(package, name)})"


def list_sql_jobs(package: str) -> list[str]:
    """Return the names of the jobs in ``package`` that have a reference query."""
    entries = (files("reelrank") / package / "sql").iterdir()
    return sorted(
        {entry.name.removesuffix(".sql") for entry in entries} - {"shared_terms"}
    )
