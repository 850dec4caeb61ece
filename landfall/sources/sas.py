"""Parallel SAS7BDAT reader that requires no connector package."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.functions.numbers import floor_to_long

BYTES_PER_RANGE = 64 * 1024 * 1024


def read_sas(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_range: int = BYTES_PER_RANGE,
) -> DataFrame:
    """Read a ``.sas7bdat`` file, or all such files in a directory, using ``schema``.

    Files are split into independently decoded byte ranges, so even a single large monthly file is
    read in parallel. Column names match case-insensitively; unknown columns are ignored and
    missing columns are null. SAS stores all numbers as doubles and pads strings with spaces, so
    ``LongType`` columns are converted, trailing spaces are trimmed, and blank strings become null.

    Tasks open files through Arrow, which supports mounted directories, HDFS and common object
    stores, and uses its own credentials.
    """
    # Import lazily because only this decoder depends on the pandas version.
    from landfall.sources import sas_pages

    # Pickle by value so executors need pandas and pyarrow installed, but not this package.
    cloudpickle.register_pickle_by_value(sas_pages)
    reader = spark.read.options(pathGlobFilter="*.sas7bdat", recursiveFileLookup=True)
    files_df = reader.format("binaryFile").load(path)
    total_bytes = files_df.agg(F.sum("length")).first()[0]
    if not total_bytes:
        raise FileNotFoundError(f"There is no .sas7bdat file in {path}")
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(bytes_per_range))
    ranges_df = files_df.select("path", F.explode(start_offsets).alias("start"))
    num_partitions = max(
        total_bytes // bytes_per_range + 1, spark.sparkContext.defaultParallelism
    )

    long_cols = [field.name for field in schema if isinstance(field.dataType, LongType)]
    storage_schema = StructType(
        [
            StructField(f.name, DoubleType()) if f.name in long_cols else f
            for f in schema
        ]
    )
    arrow_schema = to_arrow_schema(storage_schema)

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                start = byte_range["start"]
                stop = byte_range["start"] + bytes_per_range
                yield from sas_pages.decode_range(
                    byte_range["path"], start, stop, arrow_schema
                )

    decoded_df = ranges_df.repartition(num_partitions).mapInArrow(
        decode_ranges, storage_schema
    )
    return decoded_df.withColumns({name: floor_to_long(name) for name in long_cols})
