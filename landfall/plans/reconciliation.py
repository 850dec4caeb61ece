"""Build the star schema from delivered text files and reconcile source and target row counts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators import climate, dimensions
from landfall.operators.checks import DataQualityError, check_not_empty
from landfall.operators.cleaning import (
    AIRPORT_RULE,
    ARRIVAL_RULE,
    DEMOGRAPHICS_RULE,
    TEMPERATURE_RULE,
)
from landfall.operators.frames import count_by, with_table_name, union_all
from landfall.plans.fact_table import FULL_LOAD
from landfall.plans.layout import (
    AIR_TRAFFIC,
    QUARANTINE,
    US_DEMOGRAPHICS,
    temperature_history,
)
from landfall.plans.star import StarLoad
from landfall.sources.catalog import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    TEMPERATURES,
    Source,
)
from landfall.sources.deliveries import LINE_ORDER, filter_accepted
from landfall.sources.storage import write_table
from landfall.workspace import (
    materialize,
    materialize_as_table,
    output_folder,
    run_concurrently,
)

_CLEANING_RULES = {
    ARRIVALS.name: ARRIVAL_RULE,
    TEMPERATURES.name: TEMPERATURE_RULE,
    DEMOGRAPHICS.name: DEMOGRAPHICS_RULE,
    AIRPORTS.name: AIRPORT_RULE,
}


@dataclass(frozen=True)
class Delivery:
    """One source's delivered lines, parsed once and materialized in the shared directory."""

    source: Source
    file_names: DataFrame
    decoded: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, source: Source) -> "Delivery":
        """Read and parse the delivery, retaining the raw text only for rejected lines."""
        lines_df = source.read_delivery(spark, source_dir)
        rejected_text = F.when(F.col("problem").isNotNull(), F.col("line_text"))
        parsed_df = materialize_as_table(
            source.decode(lines_df).withColumn("line_text", rejected_text)
        )
        return cls(source, lines_df.select("file_name").distinct(), parsed_df)

    def raw(self) -> DataFrame:
        """Return the successfully parsed rows in the source's schema."""
        return filter_accepted(self.decoded).select(self.source.schema.names)

    def kept(self) -> DataFrame:
        """Return the cleaned rows with their file name and line number."""
        rule = _CLEANING_RULES[self.source.name]
        complete_df = filter_accepted(self.decoded).where(
            ~rule.is_incomplete(self.raw())
        )
        return rule.apply(complete_df, LINE_ORDER)

    def rejected(self) -> DataFrame:
        """Return the malformed lines with their parse error."""
        rejected_df = self.decoded.select(*LINE_ORDER, "line_text", "problem").dropna(
            subset="problem"
        )
        return with_table_name(rejected_df, self.source.delivery)

    def account(self) -> DataFrame:
        """Count the rejected, incomplete, duplicate and kept lines in each file.

        A header-only file gets a row of zeros.
        """
        is_rejected = F.col("problem").isNotNull()
        is_incomplete = _CLEANING_RULES[self.source.name].is_incomplete(self.raw())
        line_counts_df = self.decoded.groupBy("file_name").agg(
            F.count("*").alias("lines"),
            F.count_if(is_rejected).alias("rejected"),
            F.count_if(~is_rejected & is_incomplete).alias("dropped_missing"),
        )
        kept_counts_df = count_by(self.kept(), "file_name", name="kept")
        counts_df = self.file_names.join(line_counts_df, "file_name", "left").join(
            kept_counts_df, "file_name", "left"
        )
        return with_table_name(counts_df.fillna(0), self.source.delivery).selectExpr(
            "* EXCEPT (kept)",
            "lines - rejected - dropped_missing - kept AS dropped_repeats",
            "kept",
        )


def star_delivery_reconciliation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the full star schema from delivered text and return a per-file reconciliation report.

    Each line is ``rejected`` as malformed and quarantined, dropped for missing values, dropped as a
    duplicate of an earlier line, or ``kept``. Raises ``DataQualityError`` if the stored and
    quarantined row counts differ from the kept and rejected counts, or if ``strict`` is set and a
    star schema table is empty.
    """
    load = StarLoad(spark, source_dir, output_folder(spark, output_dir))
    sources = ARRIVALS, TEMPERATURES, DEMOGRAPHICS, AIRPORTS
    read_tasks = [
        partial(Delivery.read, spark, source_dir, source) for source in sources
    ]
    deliveries = run_concurrently(spark, read_tasks)
    arrivals, temperatures, demographics, airports = deliveries
    readings_df = temperatures.kept().select(schemas.READINGS.names)
    airports_df = dimensions.build_air_traffic_dimension(airports.kept())
    rejected_df = union_all(map(Delivery.rejected, deliveries)).withColumn(
        "delivery", F.lit(FULL_LOAD)
    )
    *tables, quarantine_df, report_df = run_concurrently(
        spark,
        [
            lambda: load.fact_table().replace(arrivals.raw()),
            lambda: temperature_history(spark, load.output_dir).write(readings_df),
            lambda: load.store_demographics(demographics.raw(), demographics.kept()),
            lambda: AIR_TRAFFIC.store(airports_df, load.output_dir),
            lambda: write_table(
                rejected_df, QUARANTINE.path(load.output_dir), QUARANTINE.partition_by
            ),
            lambda: materialize(union_all(map(Delivery.account, deliveries))),
        ],
    )
    fact_df, history_df, demographics_df, air_traffic_df = tables
    star_tables = load.link(fact_df, climate.country_means(history_df))
    star_tables |= {
        US_DEMOGRAPHICS.name: demographics_df,
        AIR_TRAFFIC.name: air_traffic_df,
    }
    check_not_empty(star_tables, strict)
    _validate_row_counts(
        report_df,
        {source.delivery: df for source, df in zip(sources, tables)},
        quarantine_df,
    )
    return report_df


def _validate_row_counts(
    report_df: DataFrame, tables: dict[str, DataFrame], quarantine_df: DataFrame
) -> None:
    actual_df = union_all(
        with_table_name(count_by(tables[name], name="stored"), name) for name in tables
    )
    expected_df = report_df.groupBy("table_name").agg(
        *(F.sum(c).alias(c) for c in ("kept", "rejected"))
    )
    comparison_df = actual_df.join(expected_df, "table_name", "left").join(
        count_by(quarantine_df, "table_name", name="quarantined"), "table_name", "left"
    )
    if (
        row := comparison_df.fillna(0)
        .where("stored != kept OR quarantined != rejected")
        .first()
    ):
        raise DataQualityError(
            f"{row.table_name}: {row.kept} lines were kept and {row.rejected} rejected,"
            f" but {row.stored} are stored and {row.quarantined} quarantined"
        )
