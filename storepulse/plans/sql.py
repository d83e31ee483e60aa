"""Access to the DuckDB statements kept beside each query as ``<name>.sql``.

Each statement restates what its query returns over the raw tables,
registered as views under their table names, with the query's default
parameters.  The tests run them to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("storepulse.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``.

    ``{{other}}`` inside a statement stands for the statement of query
    ``other`` (used as a subquery), so search statements build on the sale
    rows without restating them.
    """
    text = _read(name)
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + reference_sql(text[start + 2 : end].strip()) + text[end + 2 :]
    return text


def reference_sql_names() -> list[str]:
    """Names of all queries that have a DuckDB statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files("storepulse.plans").iterdir() if p.name.endswith(".sql")
    )
