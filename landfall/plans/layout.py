"""Star schema table definitions and their locations in the output directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.checks import check_not_empty
from landfall.operators.dimensions import CALENDAR_COLUMNS, CALENDAR_PARTITIONS
from landfall.operators.frames import null_safe_join
from landfall.sources import files
from landfall.sources.storage import (
    VersionedTable,
    read_table,
    write_files,
    write_table,
)
from landfall.workspace import materialize, output_folder


@dataclass(frozen=True)
class StarTable:
    """A star schema table: its name in data quality checks, directory and partition columns.

    Partitioned tables declare ``columns`` because an empty one has no files to infer a schema from.
    """

    name: str
    folder: str
    partition_by: tuple[str, ...] = ()
    columns: str | None = None

    def path(self, output_dir: str) -> str:
        """Return the table's path under ``output_dir``."""
        return f"{output_dir.rstrip('/')}/{self.folder}"

    def exists(self, spark: SparkSession, output_dir: str) -> bool:
        """Return whether the table exists in ``output_dir``."""
        return files.exists(spark, self.path(output_dir))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table from ``output_dir``."""
        return spark.read.load(self.path(output_dir), "parquet", self.columns)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each partition directory gets a single file."""
        if not self.partition_by:
            return df
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(num_partitions, *self.partition_by)

    def store(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return write_table(self.arranged(df), self.path(output_dir), self.partition_by)

    def store_checked(
        self, df: DataFrame, output_dir: str | None, strict: bool
    ) -> DataFrame:
        """Overwrite the table, check that it is not empty, and return the stored rows."""
        stored_df = self.store(df, output_folder(df.sparkSession, output_dir))
        check_not_empty({self.name: stored_df}, strict)
        return stored_df

    def unseen(
        self, df: DataFrame, key: Sequence[str], output_dir: str
    ) -> DataFrame | None:
        """Return the rows with a new ``key``, or None if the table exists and there are none."""
        spark = df.sparkSession
        if not self.exists(spark, output_dir):
            return df
        existing_keys_df = read_table(
            spark, self.path(output_dir), df.select(*key).schema
        )
        new_df = materialize(null_safe_join(df, existing_keys_df, key, "anti"))
        return None if new_df.isEmpty() else new_df

    def append(self, df: DataFrame, output_dir: str) -> None:
        """Append ``df`` without modifying existing rows."""
        write_files(
            self.arranged(df), self.path(output_dir), self.partition_by, "append"
        )

    def add_unseen(self, df: DataFrame, key: Sequence[str], output_dir: str) -> None:
        """Append only the rows with a new ``key``, so reruns are idempotent."""
        if (new_df := self.unseen(df, key, output_dir)) is not None:
            self.append(new_df, output_dir)


# Table names and directories.
FACT = StarTable("t_immigration_fact", "immigration_fact.parquet")
STREAMED_FACT = StarTable("t_immigration_fact_streamed", "immigration_fact_streamed")
CALENDAR = StarTable(
    "t_immigration_calendar",
    "immigration_calendar",
    CALENDAR_PARTITIONS,
    CALENDAR_COLUMNS,
)
COUNTRY = StarTable("t_country", "country")
US_DEMOGRAPHICS = StarTable("t_us_demographics", "demographics")
US_STATES = StarTable("t_us_states", "states")
AIR_TRAFFIC = StarTable("t_air_traffic", "air_traffic")
VISA_TYPE = StarTable("t_visa_type", "visa_type")
QUARANTINE = StarTable(
    "t_quarantine",
    "quarantine",
    ("table_name", "delivery"),
    "file_name string, line_no long, line_text string, problem string, table_name string,"
    " delivery string",
)

TABLES = (
    FACT,
    STREAMED_FACT,
    CALENDAR,
    COUNTRY,
    US_DEMOGRAPHICS,
    US_STATES,
    AIR_TRAFFIC,
    VISA_TYPE,
    QUARANTINE,
)


def temperature_history(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the merge target for temperature deliveries, partitioned by decade."""
    return VersionedTable(
        spark, f"{output_dir}/temperature_history", "nvl(year(dt), 0) DIV 10"
    )
