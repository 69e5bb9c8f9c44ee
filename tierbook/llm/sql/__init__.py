"""DuckDB reference implementations of selected corpus queries, written for clarity rather than scale."""

from importlib import resources


def read_corpus_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
