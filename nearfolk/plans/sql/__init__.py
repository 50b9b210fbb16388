"""Expected SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` file computes the result of the job of the same name over
the tables registered as views (``ratings``, ``movies``, ``rating_requests``,
``upload_lines``).  ``{prepared_cells}`` inside a file stands for the shared
cell-preparation query in ``prepared_cells.sql``.  Tests compare the Spark
jobs with these queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = ("prepared_cells", "default_neighbors")


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def expected_sql(name: str) -> str:
    """The SQL of ``name`` with shared fragments filled in."""
    text = _raw(name)
    for frag in _FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            text = text.replace(token, expected_sql(frag) if frag != "prepared_cells" else _raw(frag))
    return text


def expected_sql_names() -> list[str]:
    """Names of jobs that have expected SQL (fragments excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _FRAGMENTS)
