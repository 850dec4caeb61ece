"""Helpers for column references and row hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def fingerprint(column_names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns that, unlike a plain hash, reflects null positions."""
    with_null_flags = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, column_names)
    )
    return F.expr(f"xxhash64({with_null_flags})")
