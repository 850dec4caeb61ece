"""Parse CSV and JSON deliveries line by line so that no line is silently dropped.

Each decoder takes rows of (file_name, line_no, line_text) and adds the schema's columns plus
``problem``, which holds the rejection reason or null for an accepted line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from landfall.functions import csv
from landfall.functions.text import parse_json_object
from landfall.operators.lookup import Lookup
from landfall.workspace import materialize

# Sort key that puts lines in delivery order.
LINE_ORDER = ("file_name", "line_no")

# Files in different partition directories, such as month=4/, may have the same name.
_NAME_WITH_PARTITIONS = r"/((?:[^/=]+=[^/]*/)*[^/]+)$"

# Identifies an input split. ``serial`` is consecutive within each split.
_SPLIT_KEY = ["path", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files in a directory, as numbered lines.

    Lines are checkpointed before numbering because a rescan produces different splits if the
    number of executors has changed. ``decode_files`` avoids this checkpoint.
    """
    lines_df = materialize(_scan(spark, path)).withColumn("lines", F.lit(1))
    return _with_line_numbers(lines_df).select("file_name", "line_no", "line_text")


def decode_files(
    spark: SparkSession,
    path: str,
    text_format: str,
    decoder: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``decoder`` directly to a scan of ``path``, without computing line numbers.

    A CSV header is read from the file's first split and stays in the output, rejected as a
    "repeated header". If a JSON file is a single array, each element is treated as a line.
    """
    lines_df = _scan(spark, path)
    first_line = F.min_by("line_text", "serial").alias("first_line")
    first_line_lookup = Lookup.of(
        lines_df.where("split_start = 0").groupBy("path").agg(first_line)
    )
    placeholder_cols = {"file_name": F.col("path"), "line_no": F.lit(0)}
    if text_format == "json":
        return decoder(
            _explode_json_arrays(lines_df, path, first_line_lookup.table).withColumns(
                placeholder_cols
            )
        )

    headers_df = first_line_lookup.select(
        "path AS file_name", "1 AS line_no", "first_line AS line_text"
    ).table
    body_df = first_line_lookup.attach_to(lines_df, ["path"]).withColumns(
        placeholder_cols
    )
    decoded_df = decoder(body_df.unionByName(headers_df, allowMissingColumns=True))
    return decoded_df.withColumn(
        "problem", F.expr("if(line_text = first_line, 'repeated header', problem)")
    )


def count_accepted_and_get_rejects(decoded_df: DataFrame) -> tuple[int, DataFrame]:
    """Return the accepted line count and numbered rejected lines from ``decode_files`` output.

    A single pass retains the rejected lines and reduces accepted lines to a count per split.
    """
    reject = F.when(
        F.col("problem").isNotNull(), F.struct("serial", "line_text", "problem")
    )
    counts_df = materialize(
        decoded_df.groupBy(*_SPLIT_KEY, reject.alias("reject")).agg(
            F.count("*").alias("lines"), F.max("serial").alias("serial")
        )
    )
    numbered_df = _with_line_numbers(counts_df).select(
        *LINE_ORDER, "reject.line_text", "reject.problem"
    )
    is_file_header = is_header() & (F.col("problem") == "repeated header")
    accepted_count = (
        counts_df.where("reject IS NULL").agg(F.sum("lines")).first()[0] or 0
    )
    return accepted_count, numbered_df.where(
        F.col("problem").isNotNull() & ~is_file_header
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )


def _with_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Add file_name and line_no to materialized scan rows, each with a line count in ``lines``.

    Offsets come from per-split line counts, so only those counts are shuffled by file.
    """
    splits_df = scanned_df.groupBy(*_SPLIT_KEY).agg(
        F.sum("lines").alias("n"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("n").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *_SPLIT_KEY,
        F.regexp_extract("path", _NAME_WITH_PARTITIONS, 1).alias("file_name"),
        (cumulative_lines - F.col("last")).alias("shift"),
    )
    with_offsets_df = Lookup.of(offsets_df).attach_to(scanned_df, _SPLIT_KEY)
    return with_offsets_df.withColumn("line_no", F.col("serial") + F.col("shift"))


def _explode_json_arrays(
    lines_df: DataFrame, path: str, first_lines_df: DataFrame
) -> DataFrame:
    """Replace the lines of each file that is a single JSON array with one row per element."""
    candidate_files = (
        first_lines_df.where(F.ltrim("first_line").startswith("["))
        .select("path")
        .collect()
    )
    if not candidate_files:
        return lines_df
    file_path = F.col("_metadata.file_path").alias("path")
    whole_text_df = lines_df.sparkSession.read.text(path, wholetext=True)
    wrapped_json = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    arrays_df = materialize(
        whole_text_df.where(file_path.isin([row.path for row in candidate_files]))
        .select(
            file_path,
            F.try_variant_get(wrapped_json, "$", "array<array<variant>>").alias(
                "values"
            ),
        )
        .where("size(values) = 1 AND get(values, 0) IS NOT NULL")
        .selectExpr(
            "path", "transform(values[0], element -> to_json(element)) AS texts"
        )
    )
    exploded_df = arrays_df.select("path", F.lit(0), F.posexplode("texts")).toDF(
        *lines_df.columns
    )
    return (
        Lookup.of(arrays_df.select("path"))
        .attach_to(lines_df, ["path"], "anti")
        .unionByName(exploded_df)
    )


def is_header() -> Column:
    """Return a predicate that matches the first line of a file."""
    return F.col("line_no") == 1


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return successfully parsed lines with their schema columns, file name and line number."""
    return decoded_df.where("problem IS NULL").drop("problem", "line_text")


def with_fields(lines_df: DataFrame, separator: str) -> DataFrame:
    """Add ``fields``, an array of each line's CSV fields with their quotes preserved."""
    return _with_column_evaluated_once(
        lines_df, "fields", csv.split_fields("line_text", separator)
    )


def csv_headers(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return the ``header_text`` and column ``names`` of each file that has a first line."""
    column_names = F.transform(csv.split_fields("line_text", separator), csv.unquote)
    return lines_df.where(is_header()).select(
        "file_name",
        F.col("line_text").alias("header_text"),
        column_names.alias("names"),
    )


def decode_csv(lines_df: DataFrame, schema: StructType, separator: str) -> DataFrame:
    """Parse CSV lines, mapping fields to ``schema`` by position and skipping each file's header."""
    body_df = lines_df.where(~is_header())
    layout_cols = {"in_order": F.col("line_text"), "width": F.lit(len(schema))}
    return _decode_in_order(
        body_df.withColumns(layout_cols), schema, separator, lines_df.columns
    )


def decode_csv_by_header(
    lines_df: DataFrame, schema: StructType, separator: str
) -> DataFrame:
    """Parse CSV lines, mapping fields to ``schema`` using each file's header.

    Column names match case-insensitively and in any order. Unknown columns are ignored and
    missing columns are null.
    """
    headers_df = csv_headers(lines_df, separator).withColumn(
        "names", F.transform("names", F.lower)
    )
    indices = F.transform(
        F.lit(schema.names), lambda name: F.array_position("names", name) - 1
    )
    layouts_df = headers_df.select(
        "file_name",
        F.array_size("names").alias("width"),
        indices.cast("array<int>").alias("places"),
    )
    body_df = Lookup.of(layouts_df).attach_to(
        lines_df.where(~is_header()), ["file_name"]
    )
    ordered_fields = F.transform("places", lambda index: F.get("fields", index))
    ordered_line = F.when(
        F.array_size("fields") == F.col("width"),
        F.array_join(ordered_fields, separator, ""),
    )
    reordered_df = with_fields(body_df, separator).withColumn("in_order", ordered_line)
    return _decode_in_order(reordered_df, schema, separator, lines_df.columns)


def decode_json(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse one JSON object per line into the columns of ``schema``.

    Keys must match column names exactly. Unknown keys are ignored and missing keys are null.
    """
    records_df = _with_column_evaluated_once(
        lines_df, "record", parse_json_object("line_text", schema.names)
    )
    record = F.col("record")
    reject_reason = F.when(record.isNull(), "not one JSON object")
    for field in schema:
        if not isinstance(field.dataType, StringType):
            reject_reason = reject_reason.when(
                csv.is_unparseable(record, field), f"unreadable {field.name}"
            )
    return records_df.select(
        *lines_df.columns,
        *[csv.cast_field(record, field).alias(field.name) for field in schema],
        reject_reason.alias("problem"),
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Spark inlines a projected expression into every filter predicate that references it, but never
    inlines the output of a generator.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def _decode_in_order(
    body_df: DataFrame, schema: StructType, separator: str, passthrough_cols: list[str]
) -> DataFrame:
    """Parse ``in_order``, a CSV line in schema order; the raw line must have ``width`` fields."""
    record = F.col("record")
    field_count = F.array_size(csv.split_fields("line_text", separator))
    malformed_field = csv.first_malformed_field("in_order", schema, separator)
    parse_error = (
        F.when(F.col("width").isNull(), "no header")
        .when(field_count.isNull(), "unclosed quote")
        .when(field_count != F.col("width"), "wrong field count")
        .otherwise(F.concat(F.lit("unreadable "), malformed_field))
    )
    reject_reason = F.when(record.isNull(), parse_error)
    for field in filter(csv.needs_cast, schema):
        reject_reason = reject_reason.when(
            csv.is_out_of_range(record, field), f"unreadable {field.name}"
        )
    parsed_df = _with_column_evaluated_once(
        body_df, "record", csv.parse_record("in_order", schema, separator)
    )
    return parsed_df.select(
        *passthrough_cols,
        *[csv.cast_field(record, field).alias(field.name) for field in schema],
        reject_reason.alias("problem"),
    )
