"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

from importlib.resources import files


def get_corpus_sql(query_name: str) -> str:
    """Return the SQL text of the named query."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
