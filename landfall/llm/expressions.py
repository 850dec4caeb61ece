"""Column expressions shared across operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
