"""DuckDB SQL definitions of the corpus jobs that can be expressed in plain SQL."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    return (files("reelrank.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
