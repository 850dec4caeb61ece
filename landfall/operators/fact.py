"""The fact table: one row per arrival record."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from landfall import schemas
from landfall.functions.dates import day_number_to_date
from landfall.operators.cleaning import ARRIVAL_RULE, clean_arrivals
from landfall.operators.metrics import RowCountTracker

# Fact table column names for the record id and the two foreign keys to dimensions.
FACT_RENAMES = {
    "cicid": "immigrant_id",
    "i94res": "country_residence_code",
    "i94addr": "state_code",
}

FACT_SCHEMA = StructType(
    [
        StructField(
            FACT_RENAMES.get(name, name), StringType() if name == "arrdate" else dtype
        )
        for name, dtype in ((field.name, field.dataType) for field in schemas.ARRIVALS)
        if name not in ARRIVAL_RULE.sparse_columns
    ]
)


def build_immigration_fact(
    raw_df: DataFrame, tracker: RowCountTracker | None = None
) -> DataFrame:
    """Clean raw arrivals into fact rows, with renamed columns and ``arrdate`` as ``yyyy-MM-dd``.

    Duplicates and all other values are preserved. There is no shuffle, so streaming is supported.
    """
    if tracker:
        # Each intermediate count would copy every row, so only count the input and the output.
        return tracker.count(
            build_immigration_fact(tracker.count(raw_df, "rows read")), "complete"
        )
    return select_fact_columns(clean_arrivals(raw_df))


def select_fact_columns(arrivals: DataFrame) -> DataFrame:
    """Project arrivals onto the fact table schema. Assumes there are no blank rows."""
    renamed_df = arrivals.drop(*ARRIVAL_RULE.sparse_columns).withColumnsRenamed(
        FACT_RENAMES
    )
    return renamed_df.withColumn(
        "arrdate", day_number_to_date("arrdate").cast("string")
    )
