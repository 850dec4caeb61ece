"""Post-load data quality check: a stored table must not be empty."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.frames import count_by, with_table_name, union_all

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when loaded data fails a data quality check."""


def check_not_empty(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Check that each table has rows, then log and return the results.

    The result has ``table_name``, ``row_count`` and a ``status`` of "passed" or "failed". An empty
    table only raises ``DataQualityError`` if ``strict`` is set.
    """
    counts = union_all(
        with_table_name(count_by(table, name="row_count"), name)
        for name, table in tables.items()
    )
    results_df = counts.withColumn(
        "status", F.expr("if(row_count > 0, 'passed', 'failed')")
    )
    arrow_results = results_df.toArrow()
    empty_tables = []
    for name, row_count, status in map(dict.values, arrow_results.to_pylist()):
        level = logging.INFO if row_count else logging.WARNING
        log.log(level, "%s: check %s, %s rows stored", name, status, f"{row_count:,}")
        if not row_count:
            empty_tables.append(name)
    if strict and empty_tables:
        raise DataQualityError(f"No rows in {', '.join(empty_tables)}")
    return results_df.sparkSession.createDataFrame(arrow_results)
