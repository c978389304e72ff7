"""Reference DuckDB SQL for each report, used to test the Spark jobs."""

from __future__ import annotations

from importlib.resources import files

_SHARED_CTES_FILE = "shared_terms.sql"


def with_shared_ctes(query: str) -> str:
    """Prepend ``readings``, ``first_samples`` and the other shared CTEs to a query."""
    ctes = (files(__package__) / "plans" / "sql" / _SHARED_CTES_FILE).read_text(
        encoding="utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Return each report's SQL statement by name. The statements expect the stored tables to be registered as views."""
    sql_files = [
        file
        for folder in ("plans", "streaming")
        for file in (files(__package__) / folder / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(sql_files, key=lambda file: file.name)
        if file.name != _SHARED_CTES_FILE
    }
