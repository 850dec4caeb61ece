"""The star schema's fact table, shared by full loads, monthly loads and backfills.

It has the 25 fact columns and two optional features that stay enabled once used: partitioning by
monthly source file (sub-partitioned by delivery if a backfill requires it), and a foreign key to
the visa type dimension. Rows are neither shuffled nor sorted before writing: the sources are
monthly files, so each task already holds few months, and a large month is written by many tasks.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import is_whole
from landfall.operators.cleaning import distinct_arrival_values
from landfall.operators.dimensions import VISA_TYPE_KEY, build_visa_type_dimension
from landfall.operators.fact import FACT_SCHEMA, build_immigration_fact
from landfall.operators.lookup import Lookup
from landfall.operators.metrics import RowCountTracker, ObservedMetrics
from landfall.plans.layout import FACT, VISA_TYPE
from landfall.sources import files
from landfall.sources.catalog import ARRIVALS
from landfall.sources.storage import empty_table, read_table, write_files, write_table

MONTH_PARTITIONS = ("file_year", "file_month")
DELIVERY_PARTITIONS = (*MONTH_PARTITIONS, "delivery")

# Delivery partition value for rows that were not loaded by a backfill.
FULL_LOAD = "load"

Months = Sequence[tuple[int, int]]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def in_month(year: int, month: int) -> Column:
    """Return a predicate matching the raw or fact rows of one monthly file."""
    return (F.col("i94yr") == year) & (F.col("i94mon") == month)


def filter_by_months(df: DataFrame, months: Months) -> DataFrame:
    """Filter raw or fact rows to ``months``, pruning partitions if the table is partitioned."""
    if set(MONTH_PARTITIONS) <= set(df.columns):
        return df.where(
            _month_partition_path().isin(_partition_paths_for_months(months))
        )
    return df.where(reduce(or_, (in_month(*month) for month in months)))


@dataclass(frozen=True)
class FactTable:
    """Reads and writes the fact table in ``star_dir`` with a given partitioning and schema."""

    spark: SparkSession
    star_dir: str
    partition_by: tuple[str, ...]
    visa_key: bool

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        star_dir: str,
        partition_by: tuple[str, ...] = (),
        visa_key: bool = False,
    ) -> "FactTable":
        """Return the table with the requested options plus any already in use in ``star_dir``."""
        stored_partition_by, _ = _first_partition(spark, FACT.path(star_dir))
        has_visa_types = VISA_TYPE.exists(spark, star_dir)
        return cls(
            spark,
            star_dir,
            max(partition_by, stored_partition_by, key=len),
            visa_key or has_visa_types,
        )

    @property
    def path(self) -> str:
        """The table's root directory."""
        return FACT.path(self.star_dir)

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Read the table, with the partition columns last."""
        partition_fields = [
            StructField(name, StringType()) for name in self.partition_by
        ]
        schema = StructType([*self._schema_of_files, *partition_fields])
        return read_table(self.spark, self.path, schema, missing_ok)

    def replace(self, raw_df: DataFrame) -> DataFrame:
        """Overwrite the fact table and visa types from raw arrivals, and return the fact table."""
        if self.visa_key:
            VISA_TYPE.store(_build_visa_types(raw_df), self.star_dir)
        tracker = RowCountTracker(ARRIVALS.name)
        write_table(
            self._in_form(build_immigration_fact(raw_df, tracker)),
            self.path,
            self.partition_by,
        )
        tracker.report()
        return self.read()

    def replace_months(
        self, raw_df: DataFrame, months: Months | None = None
    ) -> DataFrame:
        """Overwrite ``months`` (default: all months in ``raw_df``) and return their stored rows.

        Other partitions are left untouched. A requested month with no arrivals is truncated.
        """
        self.convert()
        tracker = RowCountTracker("monthly arrivals")
        if months:
            raw_df = filter_by_months(raw_df, months)
        self.add_visa_types(raw_df)
        fact_df = self._in_form(build_immigration_fact(raw_df, tracker))
        observed = ObservedMetrics(
            fact_df, folders=F.collect_set(_month_partition_path())
        )
        self._overwrite_own_folders(observed.frame)
        tracker.report()

        written_months = observed.values()["folders"]
        target_months = sorted(
            {*written_months, *_partition_paths_for_months(months or [])}
        )
        delivery_suffix = (
            "" if self.partition_by == MONTH_PARTITIONS else f"/delivery={FULL_LOAD}"
        )
        written_paths = {
            f"{self.path}/{month}{delivery_suffix}" for month in written_months
        }
        for path in (
            path for month in target_months for path in self._folders_in(month)
        ):
            if path not in written_paths:
                write_table(empty_table(self.spark, self._schema_of_files), path)
        return self.read().where(_month_partition_path().isin(target_months))

    def replace_delivery(self, raw_df: DataFrame, name: str) -> int:
        """Write raw arrivals as delivery ``name`` and return the number of rows read.

        Deliveries can be written concurrently once ``convert`` and ``add_visa_types`` have run.
        """
        tracker = RowCountTracker(f"delivery {name}")
        self._overwrite_own_folders(
            self._in_form(build_immigration_fact(raw_df, tracker), name)
        )
        return tracker.report()["rows read"]

    def has_delivery(self, name: str) -> bool:
        """Return whether any month has a partition for delivery ``name``."""
        return files.has_glob_match(
            self.spark, self.path, files.partition_folder("*/*", delivery=name)
        )

    def add_visa_types(self, raw_df: DataFrame) -> None:
        """Append new visa types from ``raw_df`` to the dimension, if ``visa_key`` is enabled."""
        if self.visa_key:
            VISA_TYPE.add_unseen(
                _build_visa_types(raw_df), VISA_TYPE_KEY, self.star_dir
            )

    def convert(self) -> None:
        """Migrate the stored table if it lacks the configured partitioning or visa type key.

        The new table is written to a staging path, and the old one is renamed and kept as a
        backup. If a run fails between the two renames, the next run completes the swap.
        """
        spark = self.spark
        staging_path = f"{self.path}.converted"
        stored_partition_by, leaf_path = _first_partition(spark, self.path)
        if files.list_names(spark, leaf_path):
            needs_visa_key = (
                self.visa_key
                and "visa_type_id" not in spark.read.parquet(leaf_path).columns
            )
            if stored_partition_by == self.partition_by and not needs_visa_key:
                return
            existing_df = FactTable(
                spark, self.star_dir, stored_partition_by, visa_key=False
            ).read()
            if self.visa_key:
                visa_types_df = existing_df.select(
                    "visatype", nan_to_null("i94visa")
                ).distinct()
                VISA_TYPE.add_unseen(
                    build_visa_type_dimension(visa_types_df),
                    VISA_TYPE_KEY,
                    self.star_dir,
                )
            write_table(self._in_form(existing_df), staging_path, self.partition_by)
            files.rename(spark, self.path, f"{self.path}.before-{uuid.uuid4().hex[:8]}")
        if not files.exists(spark, self.path) and files.exists(spark, staging_path):
            files.rename(spark, staging_path, self.path)

    @property
    def _schema_of_files(self) -> StructType:
        key_fields = [StructField("visa_type_id", LongType())] if self.visa_key else []
        return StructType([*FACT_SCHEMA, *key_fields])

    def _in_form(self, fact_df: DataFrame, delivery: str = FULL_LOAD) -> DataFrame:
        """Look up each row's ``visa_type_id``, if enabled, and add missing partition columns."""
        if self.visa_key:
            # Join on a copy of the column, because the fact table preserves NaN categories.
            visa_types_df = VISA_TYPE.read(self.spark, self.star_dir)
            visa_lookup = Lookup.of(
                visa_types_df.withColumnRenamed("i94visa", "category")
            )
            normalized_df = fact_df.withColumn("category", nan_to_null("i94visa"))
            joined_df = visa_lookup.attach_to(
                normalized_df, ["visatype", "category"], nulls_equal=True
            )
            fact_df = joined_df.select(*fact_df.columns, "visa_type_id")
        partition_values = (
            _partition_value("i94yr"),
            _partition_value("i94mon"),
            F.lit(delivery),
        )
        partition_cols = zip(self.partition_by, partition_values)
        return fact_df.withColumns(
            {
                name: value
                for name, value in partition_cols
                if name not in fact_df.columns
            }
        )

    def _overwrite_own_folders(self, df: DataFrame) -> None:
        write_files(
            df,
            self.path,
            self.partition_by,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )

    def _folders_in(self, month_partition: str) -> list[str]:
        """List the leaf partition directories of a month."""
        month_path = f"{self.path}/{month_partition}"
        if self.partition_by == MONTH_PARTITIONS:
            return [month_path] if files.exists(self.spark, month_path) else []
        return [
            f"{month_path}/{name}" for name in files.list_names(self.spark, month_path)
        ]


def _build_visa_types(raw_df: DataFrame) -> DataFrame:
    return build_visa_type_dimension(
        distinct_arrival_values(raw_df, "visatype", nan_to_null("i94visa"))
    )


def _partition_value(col_name: str) -> Column:
    """Format a numeric column as a partition value, e.g. 4.0 as ``4``.

    Invalid years and months get their own partitions, and NaN becomes null.
    """
    as_string = nan_to_null(col_name).cast("string")
    return F.when(is_whole(col_name), F.floor(col_name).cast("string")).otherwise(
        as_string
    )


def _month_partition_path() -> Column:
    segments = (
        F.concat(F.lit(f"{key}="), F.coalesce(key, F.lit(_NULL_PARTITION)))
        for key in MONTH_PARTITIONS
    )
    return F.concat_ws("/", *segments)


def _partition_paths_for_months(months: Months) -> list[str]:
    return [f"file_year={year:d}/file_month={month:d}" for year, month in months]


def _first_partition(spark: SparkSession, path: str) -> tuple[tuple[str, ...], str]:
    """Return a stored table's partition columns and the path of its first leaf directory."""
    columns = []
    while (names := files.list_names(spark, path)) and "=" in names[0]:
        columns.append(names[0].partition("=")[0])
        path = f"{path}/{names[0]}"
    return tuple(columns), path
