"""Cleaning rules for the four datasets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import schemas
from landfall.functions.columns import ColumnOrName
from landfall.functions.missing import all_missing, any_missing
from landfall.operators.dedupe import keep_first
from landfall.operators.metrics import RowCountTracker, ObservedMetrics
from landfall.workspace import materialize


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning steps for a source, applied in this order.

    sparse_columns: columns to drop because they are nearly always missing.
    required: rows missing a value in any of these columns are dropped.
    drop_blank_rows: whether to drop rows in which every value is missing.
    key: columns to deduplicate on; if empty, duplicates are kept.
    """

    sparse_columns: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    drop_blank_rows: bool = False
    key: tuple[str, ...] = ()

    def is_incomplete(self, raw_df: DataFrame) -> Column:
        """Return a predicate matching the rows of ``raw_df`` to drop for missing values."""
        missing_required = any_missing(raw_df, self.required)
        if self.drop_blank_rows:
            return missing_required | all_missing(raw_df.drop(*self.sparse_columns))
        return missing_required

    def complete_rows(self, raw_df: DataFrame) -> DataFrame:
        """Drop sparse columns and incomplete rows from ``raw_df``, without deduplicating."""
        return raw_df.where(~self.is_incomplete(raw_df)).drop(*self.sparse_columns)

    def apply(
        self,
        raw_df: DataFrame,
        order: Sequence[str] = (),
        tracker: RowCountTracker | None = None,
    ) -> DataFrame:
        """Clean ``raw_df``. ``order`` ranks duplicates; ``tracker`` counts rows after each step."""
        df = self.complete_rows(raw_df)
        if tracker and (self.required or self.drop_blank_rows):
            df = tracker.count(df, "complete")
        if self.key:
            df = keep_first(df, self.key, order)
            if tracker:
                df = tracker.count(df, "unique")
        return df


# Occupation, update flag and service number are missing in over 90% of the arrivals.
ARRIVAL_RULE = CleaningRule(
    sparse_columns=("occup", "entdepu", "insnum"), drop_blank_rows=True
)

TEMPERATURE_RULE = CleaningRule(
    required=("average_temperature",), key=schemas.TEMPERATURE_KEY
)

# These five metrics are required for every city.
DEMOGRAPHICS_RULE = CleaningRule(
    required=(
        "male_population",
        "female_population",
        "number_of_veterans",
        "foreign_born",
        "average_household_size",
    ),
    key=schemas.DEMOGRAPHICS_KEY,
)

# Over 80% of the airports have no IATA code.
AIRPORT_RULE = CleaningRule(sparse_columns=("iata_code",), key=schemas.AIRPORT_KEY)

# The default key treats all airports without codes as duplicates; this key distinguishes them.
WIDE_AIRPORT_KEY = (*schemas.AIRPORT_KEY, "name", "iso_country")


def clean_arrivals(raw_df: DataFrame) -> DataFrame:
    """Drop sparse columns and blank rows from raw arrivals. Supports streaming input.

    Detecting a blank row requires reading all 25 columns. Jobs that already filter on a non-null
    value can skip this step and benefit from column pruning.
    """
    return ARRIVAL_RULE.apply(raw_df)


def distinct_arrival_values(raw_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct values of ``columns`` in the clean arrivals, scanning only those columns.

    Blank rows can only contribute the all-null combination. If it occurs, the remaining columns
    are scanned only until a non-blank arrival with that combination is found.
    """
    distinct_df = raw_df.select(*columns).distinct()
    is_all_missing = all_missing(distinct_df)
    metrics = ObservedMetrics(distinct_df, unknown=F.count_if(is_all_missing))
    result_df = materialize(metrics.frame)
    matching_arrivals = clean_arrivals(raw_df).select(*columns).where(is_all_missing)
    if metrics.values()["unknown"] and matching_arrivals.isEmpty():
        return result_df.where(~is_all_missing)
    return result_df
