"""Intermediate tables that survive executor loss and are deleted when their operator finishes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.files import hadoop_path
from landfall.workspace import output_folder

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Later steps read stored tables, so a step's shuffle files can be deleted as soon as it ends.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: texts are long and are copied several times en route to a Python worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1500",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def stored(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` to a new Parquet table, by default in the shared folder, and read it back."""
    spark = frame.sparkSession
    path = output_folder(spark, path)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Apply Spark settings that limit disk and memory use, and restore the originals on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Apply ``lean_steps`` and yield a variant of ``stored`` whose tables are deleted on exit."""
    scratch_dir = output_folder(spark)
    table_ids = count()
    try:
        with lean_steps(spark):
            yield lambda frame: stored(frame, f"{scratch_dir}/{next(table_ids)}")
    finally:
        fs, scratch_path = hadoop_path(spark, scratch_dir)
        fs.delete(scratch_path, True)
