"""Missing value helpers. Null and floating-point NaN count as missing; empty strings do not."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from landfall.functions.columns import quoted


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, DoubleType | FloatType)


def nan_to_null(name: str) -> Column:
    """Replace NaN with null in the floating-point column ``name``, preserving its name."""
    return F.expr(f"nanvl({quoted(name)}, NULL)").alias(name)


def _is_missing_sql(field: StructField) -> str:
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if is_floating(field)
        else f"({name} IS NULL)"
    )


def all_missing(df: DataFrame) -> Column:
    """Check whether every value in a row is missing."""
    return F.expr(" AND ".join(_is_missing_sql(field) for field in df.schema))


def any_missing(df: DataFrame, column_names: tuple[str, ...]) -> Column:
    """Check whether a row has a missing value in any of the given columns."""
    return F.expr(
        " OR ".join(_is_missing_sql(df.schema[name]) for name in column_names)
        or "false"
    )


def missing_counts(df: DataFrame) -> Column:
    """Aggregate: count missing values per column, as an array of (column_name, missing)."""
    counts = ", ".join(f"count_if({_is_missing_sql(field)})" for field in df.schema)
    return F.arrays_zip(
        F.lit(df.columns).alias("column_name"),
        F.expr(f"array({counts})").alias("missing"),
    )


def missing_masks(df: DataFrame) -> Column:
    """Return an array of 64-bit masks per row, with bit ``i`` set if column ``i`` is missing."""

    def build_mask_sql(fields: tuple[StructField, ...]) -> str:
        return " | ".join(
            f"shiftleft(bigint{_is_missing_sql(f)}, {bit})"
            for bit, f in enumerate(fields)
        )

    return F.expr(f"array({', '.join(map(build_mask_sql, batched(df.schema, 64)))})")


def decode_missing_masks(masks_col: str, column_names: list[str]) -> Column:
    """Return the column names whose bits are set in the output of ``missing_masks``."""

    def is_bit_set(_: Column, index: Column) -> Column:
        return F.getbit(F.get(masks_col, F.shiftright(index, 6)), index % 64) == 1

    return F.filter(F.lit(column_names), is_bit_set)
