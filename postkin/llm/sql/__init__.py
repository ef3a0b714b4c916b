"""Reference DuckDB queries for the corpus reports that can be expressed in SQL. Tests compare results against them."""

from importlib.resources import files


def load_report_sql(report_name: str) -> str:
    return (files(__name__) / f"{report_name}.sql").read_text(encoding="utf-8")
