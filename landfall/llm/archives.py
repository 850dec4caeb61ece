"""Helpers for writing custom file formats through Spark and opening the files inside tasks."""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.files import list_names, rename


def write_records(
    df: DataFrame, output_dir: str, suffix: str, terminator: str, records_per_file: int
) -> None:
    """Write each row of a single-column DataFrame as raw bytes followed by ``terminator``.

    Spark commits the files, so output from failed or duplicate task attempts never appears. The
    files are then renamed with ``suffix``. If ``output_dir`` exists, raise without modifying it.
    """
    spark = df.sparkSession
    writer = df.select(F.col(*df.columns).cast("string")).write
    writer.options(maxRecordsPerFile=records_per_file).text(
        output_dir, "none", terminator
    )
    for name in list_names(spark, output_dir):
        rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{suffix}",
        )


def list_files(spark: SparkSession, base_dir: str, *suffixes: str) -> DataFrame:
    """Recursively list the path and length of non-empty files matching any of ``suffixes``."""
    glob_pattern = "*{" + ",".join(suffixes) + "}"
    reader = spark.read.options(pathGlobFilter=glob_pattern, recursiveFileLookup=True)
    return (
        reader.format("binaryFile")
        .load(base_dir)
        .select("path", "length")
        .where("length > 0")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a listed file with Arrow, which supports mounted filesystems, HDFS and object stores."""
    fs, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return fs.open_input_file(fs_path)
