"""Upserts that keep stored tables up to date as corrections and additions are delivered.

Each table is a ``VersionedTable`` inside ``output_dir``, so it stays readable during a merge and
after an interrupted one. A merge rewrites only the partitions affected by its delivery and is
idempotent: merging the same delivery again changes no stored value.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.functions.dates import filing_date
from landfall.functions.missing import nan_to_null
from landfall.operators import climate
from landfall.operators.cleaning import DEMOGRAPHICS_RULE, TEMPERATURE_RULE
from landfall.operators.dedupe import keep_first
from landfall.operators.fact import select_fact_columns
from landfall.operators.metrics import RowCountTracker
from landfall.operators.ranges import RangePartitioner
from landfall.operators.upsert import upsert, upsert_newer
from landfall.plans.ingest import read_valid_rows
from landfall.plans.layout import temperature_history
from landfall.sources.catalog import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    TEMPERATURES,
    Source,
)
from landfall.sources.deliveries import LINE_ORDER
from landfall.sources.storage import VersionedTable
from landfall.workspace import materialize, output_folder, run_concurrently

# Record IDs are ascending, so a delivery spans few ID ranges. Distant ranges share a partition.
_RECORD_PARTITION_EXPR = "pmod(immigrant_id DIV 10000000, 65536)"


def _merge_delivery(
    source: Source,
    source_dir: str,
    table: VersionedTable,
    schema: StructType,
    load_initial_rows: Callable[[], DataFrame],
    required_columns: Sequence[str],
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Upsert delivered rows into ``table``, skipping those missing any ``required_columns`` value.

    Rows are matched on the source's key. If the table doesn't exist yet, it is initialized from
    ``load_initial_rows``. If ``ranges`` is given, the initial rows must already be partitioned by it.
    """
    spark = table.spark
    row_counts = RowCountTracker(source.delivery)

    def initialize_table_if_missing() -> None:
        if table.read(schema) is None:
            table.write(load_initial_rows(), is_arranged=ranges is not None)

    def materialize_delivery() -> DataFrame:
        valid_df = read_valid_rows(spark, source_dir, source, row_counts).dropna(
            subset=required_columns
        )
        return materialize(
            row_counts.count(valid_df.select(*schema.names, *LINE_ORDER), "complete")
        )

    _, updates_df = run_concurrently(
        spark, [initialize_table_if_missing, materialize_delivery]
    )
    row_counts.report()
    partition_expr = F.expr(table.part)
    merge_fn = partial(
        upsert,
        delivered=updates_df,
        key=source.key,
        order=LINE_ORDER,
        part=partition_expr,
        ranges=ranges,
    )
    return table.merge(updates_df, schema, merge_fn)


def airport_delivery_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered airports by ``ident`` and return all rows with their merge ``action``.

    The first run initializes the table from the airport source. The last delivered line for each
    ``ident`` replaces the entire stored row. No rows are deleted.
    """
    keyed_source = replace(AIRPORTS, key=("ident",))

    def load_airports() -> DataFrame:
        return keep_first(
            AIRPORTS.read(spark, source_dir).dropna(subset="ident"), keyed_source.key
        )

    path = f"{output_folder(spark, output_dir)}/airport_list"
    table = VersionedTable(spark, path, "pmod(ascii(ident), 32)")
    return _merge_delivery(
        keyed_source,
        source_dir,
        table,
        AIRPORTS.schema,
        load_airports,
        keyed_source.key,
    )


def prepare_temperature_history(
    raw_df: DataFrame, source_dir: str, history_table: VersionedTable
) -> DataFrame:
    """Clean the raw temperatures from ``source_dir`` for writing to ``history_table``."""
    # Range partitioning scans the input more than once, which is cheap only for columnar formats.
    if not TEMPERATURES.locate(history_table.spark, source_dir).endswith(
        (".parquet", ".orc")
    ):
        raw_df = materialize(raw_df.select(schemas.READINGS.names))
    return climate.deduplicate_readings(raw_df, part=F.expr(history_table.part))


def temperature_delivery_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered temperatures and return all history rows with their merge ``action``.

    The first run initializes the history table from the temperature source. The last delivered
    measurement for each city and date replaces the stored one.
    """

    def load_history() -> DataFrame:
        return prepare_temperature_history(
            TEMPERATURES.read(spark, source_dir), source_dir, table
        )

    table = temperature_history(spark, output_folder(spark, output_dir))
    return _merge_delivery(
        TEMPERATURES,
        source_dir,
        table,
        schemas.READINGS,
        load_history,
        TEMPERATURE_RULE.required,
        climate.SERIES_RANGES,
    )


def demographics_delivery_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered city demographics and return all rows with their merge ``action``.

    The first run initializes the table from the cleaned demographics. The last complete line for
    each city and race replaces the entire stored row, so incomplete rows never erase stored values.
    """

    def load_demographics() -> DataFrame:
        raw_df = DEMOGRAPHICS.read(spark, source_dir)
        return DEMOGRAPHICS_RULE.apply(
            raw_df.withColumn("median_age", nan_to_null("median_age"))
        )

    path = f"{output_folder(spark, output_dir)}/city_figures"
    table = VersionedTable(spark, path, "pmod(hash(state_code), 16)")
    return _merge_delivery(
        DEMOGRAPHICS,
        source_dir,
        table,
        DEMOGRAPHICS.schema,
        load_demographics,
        DEMOGRAPHICS_RULE.required,
    )


def merge_filings(filings_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert raw arrival filings into the current records table, keeping one fact row per ID.

    A record is refiled when a departure is added or its state is corrected. Across stored and new
    rows, the latest filing is kept, with ties broken by latest departure, then greatest state code.
    Returns each stored record's ID with those three values and its merge ``action``.
    """
    row_counts = RowCountTracker("filings")
    valid_df = row_counts.count(filings_df, "rows read").where("cicid IS NOT NULL")
    updates_df = select_fact_columns(valid_df).withColumn("filed_on", filing_date())
    updates_df = row_counts.count(updates_df, "with an id")

    table = VersionedTable(
        filings_df.sparkSession, f"{output_dir}/current_records", _RECORD_PARTITION_EXPR
    )
    key_columns = ["immigrant_id"]
    version_columns = ["filed_on", nan_to_null("depdate"), "state_code"]
    partition_expr = F.expr(table.part)
    merge_fn = partial(
        upsert_newer,
        delivered=updates_df,
        key=key_columns,
        version=version_columns,
        part=partition_expr,
    )
    merged_df = table.merge(updates_df, updates_df.schema, merge_fn)
    row_counts.report()
    return merged_df.select("immigrant_id", *version_columns, "action")


def arrival_filings_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the arrivals from ``source_dir`` into the current records table.

    Unlike the fact table, this table keeps only the latest filing of each record.
    """
    return merge_filings(
        ARRIVALS.read(spark, source_dir), output_folder(spark, output_dir)
    )
