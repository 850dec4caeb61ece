"""Helpers for keying documents and passing a caller's columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.lookup import Lookup
from landfall.sources.files import resolve_path

KEY = ["id", "variant"]

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``directory``."""
    return spark.read.parquet(resolve_path(directory, f"{name}.parquet"))


def whole_text(name: str = "text") -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def id_sort_key(name: str = "doc_id") -> Column:
    """Cast the id column to long, replacing nulls with ``MAX_ID`` so that they sort last."""
    return F.coalesce(F.col(name).cast("long"), F.lit(MAX_ID))


def to_keyed_rows(documents_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``KEY``, ``text``, ``extra_cols`` as strings, and the input columns nested in ``row``.

    The key orders and identifies documents even when ``doc_id`` is null or duplicated: ``variant``
    is 0 for a unique id, and otherwise a hash of the id, text and ``extra_cols``. Only duplicate
    rows share a key. Nesting the input in ``row`` avoids name collisions with operator columns.
    """
    content_cols = ["text", *extra_cols]
    df = documents_df.select(
        id_sort_key().alias("id"),
        *map(whole_text, content_cols),
        F.struct("*").alias("row"),
    )
    duplicate_ids = Lookup.of(df.groupBy("id").count().where("count > 1"))
    if not duplicate_ids.row_count:
        return df.withColumn("variant", F.lit(0).cast("long"))
    variant = F.when(F.col("count").isNull(), 0).otherwise(
        F.xxhash64("id", *content_cols).bitwiseOR(1)
    )
    return (
        duplicate_ids.attach_to(df, ["id"]).withColumn("variant", variant).drop("count")
    )


def from_keyed_rows(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_cols``, overwriting columns of the same name."""
    row = F.col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which operators use to bound partition sizes."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
