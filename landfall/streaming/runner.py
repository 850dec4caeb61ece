"""Shared streaming utilities: the landing directory source, checkpointing and a change log."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from landfall.sources import files
from landfall.sources.catalog import Source
from landfall.sources.storage import read_table, write_table

FILES_PER_BATCH = 1000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Each micro-batch commits every state partition, so use only a few for state bounded by code lists.
SMALL_STATE_SETTINGS = {_SHUFFLE_PARTITIONS_SETTING: "8"}

# Keep state on executor disks instead of the heap, and checkpoint only the changes.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def read_landing(
    spark: SparkSession, source: Source, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the source's Parquet files from ``landing_dir`` and its subdirectories.

    Raises ``maxFileAge``, since by default Spark ignores files a week older than the latest one.
    """
    reader = spark.readStream.schema(source.schema).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
    return reader.parquet(landing_dir)


def large_state_settings(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, str]:
    """Return settings for unbounded state, using RocksDB unless the session overrides it."""
    defaults = {
        name: value
        for name, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    return defaults | (
        {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)} if num_partitions else {}
    )


def process_available_files(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_path: str,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the streaming query for ``table_path`` until all available files are processed.

    A query copies the session config when it starts, so ``settings`` apply only to this query.
    """
    checkpointed_writer = writer.option("checkpointLocation", f"{table_path}.progress")
    with _override_settings(spark, settings or {}):
        query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass(frozen=True)
class ChangeLog:
    """A streaming aggregate stored as a log of the rows updated by each micro-batch.

    Write cost is therefore proportional to the changes. Each batch overwrites its own directory,
    so retries after a failure are idempotent. Every ``snapshot_every``-th batch writes a full
    snapshot instead, and readers skip all earlier batches.
    Filters on the key columns in ``partition_by`` prune partitions within each batch.
    """

    path: str
    key: Sequence[str]
    snapshot_every: int = 50
    partition_by: Sequence[str] = ()

    def follow(
        self,
        aggregate_df: DataFrame,
        state_settings: Mapping[str, str],
        after_batch: Callable[[int], None] = lambda _: None,
    ) -> DataFrame:
        """Run ``aggregate_df`` on available files with ``state_settings``; return its current rows.

        ``after_batch`` is called with each logged batch ID, possibly again after a failure.
        """

        def process_batch(changes_df: DataFrame, batch_id: int) -> None:
            self.add(changes_df, batch_id)
            after_batch(batch_id)

        writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        process_available_files(
            aggregate_df.sparkSession, writer, self.path, state_settings
        )
        return self.current(aggregate_df.sparkSession, aggregate_df.schema)

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write the rows changed by a batch, or a full snapshot when one is due."""
        if batch_id and batch_id % self.snapshot_every == 0:
            since_snapshot = F.col("batch").between(
                batch_id - self.snapshot_every, batch_id - 1
            )
            log_df = self._logged(changes_df.sparkSession, changes_df.schema).where(
                since_snapshot
            )
            changes_df = self._latest(
                log_df.unionByName(changes_df.withColumn("batch", F.lit(batch_id)))
            )
        if self.partition_by:
            changes_df = changes_df.hint("rebalance", *self.partition_by)
        write_table(changes_df, self._folder(batch_id), self.partition_by)

    def changes(
        self, spark: SparkSession, schema: StructType, batch_id: int
    ) -> DataFrame:
        """Read the rows written by the given batch."""
        return read_table(spark, self._folder(batch_id), schema)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return the latest row for each key."""
        recent_df = self._logged(spark, schema).where(
            F.col("batch") >= self._last_snapshot(spark)
        )
        return self._latest(recent_df)

    def _folder(self, batch_id: int) -> str:
        return files.partition_folder(self.path, batch=batch_id)

    def _last_snapshot(self, spark: SparkSession) -> int:
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in files.list_names(spark, self.path)
        )
        snapshot_ids = sorted(
            (b for b in batch_ids if b % self.snapshot_every == 0), reverse=True
        )
        return next(
            (
                b
                for b in snapshot_ids
                if files.exists(spark, f"{self._folder(b)}/_SUCCESS")
            ),
            0,
        )

    def _logged(self, spark: SparkSession, schema: StructType) -> DataFrame:
        log_schema = StructType([*schema, StructField("batch", LongType())])
        return read_table(spark, self.path, log_schema, missing_ok=True)

    def _latest(self, log_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in log_df.columns if name not in (*self.key, "batch")
        ]
        return log_df.groupBy(*self.key).agg(
            *[F.max_by(c, "batch").alias(c) for c in value_cols]
        )
