"""Parquet and CSV I/O. Every full-table writer returns a DataFrame backed by the written files."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.columns import quoted
from landfall.functions.csv import QUOTE_OPTIONS
from landfall.sources import files

# Values may contain line breaks, so CSV files are not splittable; this keeps each file small.
CSV_ROWS_PER_FILE = 1_000_000

_CSV_DIALECT = {"header": True, "lineSep": "\n", **QUOTE_OPTIONS}

# Maximum concurrent partition writers per task, unless the session sets its own limit.
# A task that exceeds it falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# One session entry per active write that relies on OPEN_FILES_PER_TASK.
_active_write_sessions: list[SparkSession] = []
_active_writes_lock = threading.Lock()


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty at planning time."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read a Parquet table with its columns, including partition columns, in ``schema`` order.

    With ``missing_ok``, return an empty DataFrame if the table does not exist yet.
    """
    if missing_ok and not files.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers. If writes overlap, the last to finish resets the config."""
    with _active_writes_lock:
        owns_setting = (
            spark in _active_write_sessions
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
            _active_write_sessions.append(spark)
    try:
        yield
    finally:
        if owns_setting:
            with _active_writes_lock:
                _active_write_sessions.remove(spark)
                if spark not in _active_write_sessions:
                    spark.conf.unset(OPEN_FILES_SETTING)


def write_files(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "error",
    **options: str,
) -> None:
    """Write Parquet files using concurrent partition writers to avoid a sort.

    By default, Spark sorts each task's rows by partition, which buffers all of them uncompressed.
    """
    with _concurrent_output_writers(frame.sparkSession):
        frame.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(
            path
        )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any output of a previous or interrupted run."""
    write_files(frame, path, partition_by, "overwrite", partitionOverwriteMode="static")
    return read_table(frame.sparkSession, path, frame.schema)


def write_with_quarantine(
    frame: DataFrame, path: str, is_rejected: Column
) -> tuple[DataFrame, DataFrame]:
    """Store good rows in ``path/verdict=accepted`` and the others in ``path/verdict=quarantined``.

    One partitioned write reads and checks the input once. Returns both parts, in that order.
    """
    labeled_df = frame.withColumn(
        "verdict", F.when(is_rejected, "quarantined").otherwise("accepted")
    )
    stored_df = write_table(labeled_df, path, ["verdict"])
    is_accepted = F.col("verdict") == "accepted"
    return stored_df.where(is_accepted).drop("verdict"), stored_df.where(
        ~is_accepted
    ).drop("verdict")


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as CSV with a header, preserving string values exactly.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    frame.write.mode("overwrite").options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
        **_CSV_DIALECT,
    ).csv(path)
    return read_exported_csv(frame.sparkSession, path, frame.schema)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # Spark reads "" as null unless nullValue is set to a string that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema)
    return reader.options(multiLine=True, nullValue=null_sentinel, **_CSV_DIALECT).csv(
        path
    )


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table with copy-on-write partitions.

    ``part`` is a SQL expression that maps a row's key to its partition, a bounded integer. Each
    version contains only the partitions it rewrote, plus a manifest that maps every partition to
    its version. A version is committed once its manifest exists, so an interrupted write leaves the
    previous one readable. Assumes a single writer. The table owner must clean up old partitions.
    """

    spark: SparkSession
    path: str
    part: str = "0"

    def read(self, schema: StructType) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        manifest = self._current_parts()
        return None if manifest is None else self._read(manifest, schema)

    def write(self, frame: DataFrame, is_arranged: bool = False) -> DataFrame:
        """Write ``frame`` as a new version that replaces the whole table.

        Shuffles by partition, unless ``is_arranged`` says each task already covers few partitions.
        """
        partitioned_df = self._with_part(frame)
        return self._store(
            partitioned_df if is_arranged else partitioned_df.hint("rebalance", "part"),
            {},
        )

    def merge(
        self,
        delivered: DataFrame,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite the partitions affected by ``delivered``; return all rows with their ``action``.

        ``merge_fn`` maps the existing rows of those partitions to their new rows and actions. Its
        output is written without another shuffle, so each task should cover few partitions. The
        action is stored only as a directory name; rows in unaffected partitions get "kept".
        """
        manifest = self._current_parts() or {}
        part_ids = delivered.selectExpr(self.part).distinct().collect()
        affected = {f"part={part_id}" for (part_id,) in part_ids}
        unchanged = {
            part: version for part, version in manifest.items() if part not in affected
        }
        existing_df = self._read(
            {part: manifest[part] for part in affected & manifest.keys()}, schema
        )
        merged_df = self._store(
            self._with_part(merge_fn(existing_df)), unchanged, "action"
        )
        return merged_df.unionByName(
            self._read(unchanged, schema).withColumn("action", F.lit("kept"))
        )

    def _versions(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _current_parts(self) -> dict[str, int] | None:
        for version in reversed(self._versions()):
            if files.exists(
                self.spark, manifest_path := f"{self._folder(version)}/_COMPLETE"
            ):
                return files.read_record(self.spark, manifest_path)
        return None

    def _read(self, manifest: Mapping[str, int], schema: StructType) -> DataFrame:
        if not manifest:
            return empty_table(self.spark, schema)
        paths = [
            f"{self._folder(version)}/{part}"
            for part, version in sorted(manifest.items())
        ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _with_part(self, frame: DataFrame) -> DataFrame:
        return frame.withColumn("part", F.expr(self.part))

    def _store(
        self, df: DataFrame, unchanged: Mapping[str, int], *subpartition_cols: str
    ) -> DataFrame:
        version = max(self._versions(), default=0) + 1
        version_dir = self._folder(version)
        write_files(df, version_dir, ["part", *subpartition_cols])
        written = dict.fromkeys(files.list_names(self.spark, version_dir), version)
        files.write_record(
            self.spark, f"{version_dir}/_COMPLETE", {**unchanged, **written}
        )
        return read_table(self.spark, version_dir, df.drop("part").schema)
