"""DuckDB reference queries for validating the output of the Spark jobs.

Each statement is named after its job, lives in the ``sql`` folder of the job's package, and reads
views named after the sources. A ``-- uses: a, b`` directive includes statements a and b as CTEs.

Source columns are checked with ``isnan`` and never compared with NaN: Parquet statistics exclude
NaN, and DuckDB optimizes comparisons away based on those statistics.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, for both jobs and shared tables."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def build_statement(name: str) -> str:
    """Build the self-contained SQL for the job or shared table ``name``."""
    return with_shared_tables(_read_sql(name))


def with_shared_tables(sql: str) -> str:
    """Prepend a CTE for each shared table that ``sql`` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(query: str) -> None:
        for dependencies in re.findall(r"^-- uses: (.*)$", query, re.MULTILINE):
            for name in dependencies.split(", "):
                if name not in ctes:
                    resolve_dependencies(_read_sql(name))
                    ctes[name] = _read_sql(name)

    resolve_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _read_sql(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL statement named {name}")
