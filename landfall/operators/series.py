"""Time series gap filling for moving averages and running totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_gaps(
    counts: DataFrame,
    key: Sequence[str],
    period: str,
    start: date | int,
    end: date | int,
) -> DataFrame:
    """Return a row for every ``period`` from ``start`` to ``end`` inclusive, for each existing key.

    ``counts`` must have at most one row per key and period and cover about a year, which bounds
    the map built per key. All other columns are counts and are 0 in the added rows. The result
    stays partitioned by ``key``, so a window over it needs no further shuffle.
    """
    measures = [name for name in counts.columns if name not in (*key, period)]
    measures_by_period = F.map_from_entries(
        F.collect_list(F.struct(period, F.struct(*measures)))
    )
    series = counts.groupBy(*key).agg(measures_by_period.alias("_known"))
    dense_series = series.withColumn(
        period, F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    period_values = F.try_element_at("_known", period)
    filled = [
        F.coalesce(period_values[name], F.lit(0)).alias(name) for name in measures
    ]
    return dense_series.select(*key, period, *filled)
