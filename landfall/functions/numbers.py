"""Strict numeric parsing and integer checks.

A plain cast also accepts ``12d``, ``0x1p4`` and ``inf``, so strings are validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, as_column

UNSIGNED_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)"
DECIMAL = rf"[+-]?{UNSIGNED_DECIMAL}"
INTEGER = r"[+-]?\d++"
NUMBER = rf"{DECIMAL}(?:[eE]{INTEGER})?"

_LONG_LIMIT = 2.0**63


def _parse(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A *{pattern} *\z"), text.try_cast("double"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``0123`` or ``-12.5``, ignoring surrounding spaces."""
    return _parse(text, DECIMAL)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional exponent, ignoring surrounding spaces."""
    return _parse(text, NUMBER)


def fits_long(number: ColumnOrName) -> Column:
    """Check whether a floating-point number is within the signed 64-bit integer range."""
    number = as_column(number)
    return (number >= -_LONG_LIMIT) & (number < _LONG_LIMIT)


def floor_to_long(number: ColumnOrName) -> Column:
    """Round down to a long; null for NaN and values outside the 64-bit range."""
    return F.when(fits_long(number), F.floor(number))


def is_whole(number: ColumnOrName) -> Column:
    """Check whether a floating-point number converts losslessly to a 64-bit integer."""
    return fits_long(number) & (as_column(number) == F.rint(number))


def is_whole_between(number: ColumnOrName, min_value: int, max_value: int) -> Column:
    """Check whether a number is an integer between ``min_value`` and ``max_value``, inclusive."""
    number = as_column(number)
    return number.between(min_value, max_value) & (number == F.rint(number))


def has_variance(number: ColumnOrName) -> Column:
    """Aggregate: check whether the values differ by more than floating-point rounding error."""
    min_value = F.min(number)
    max_value = F.max(number)
    return max_value - min_value > 1e-12 * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: compute the Pearson correlation of complete pairs.

    Return null instead of raising if either column is constant.
    """
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_variance(x) & has_variance(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
