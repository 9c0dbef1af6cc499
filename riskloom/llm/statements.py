"""Reference SQL queries for cross-checking the output of selected corpus jobs with DuckDB."""

from __future__ import annotations

from importlib.resources import files


def load_sql(job: str) -> str:
    return (files("riskloom.llm") / "sql" / f"{job}.sql").read_text(encoding="utf-8")
