"""Catalog of the warehouse's five sources and how to locate and read them.

The source directory stores each source as ``<name>.<format>``, either a file or a directory.
Additional text deliveries are stored alongside them, as ``<delivery>.parquet`` with one row per
line or as a ``<delivery>`` directory of raw text files.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.sources import deliveries, files
from landfall.sources.sas import read_sas

log = logging.getLogger(__name__)

# Supported file extensions, in lookup order.
FORMATS = ("parquet", "sas7bdat", "csv", "json", "orc")
_TEXT_FORMATS = ("csv", "json")


@dataclass(frozen=True)
class Source:
    """A source definition: name, schema, natural key and text parsing options."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    delivery: str | None = None
    text_format: str = "csv"
    separator: str = ","
    columns_by_header: bool = False

    def locate(
        self, spark: SparkSession, source_dir: str, file_name: str | None = None
    ) -> str:
        """Return the source's path in ``source_dir``; ``file_name`` overrides the default name."""
        candidates = (
            [file_name] if file_name else [f"{self.name}.{ext}" for ext in FORMATS]
        )
        for candidate in candidates:
            path = files.resolve_path(source_dir, candidate)
            if file_name or files.exists(spark, path):
                return path
        raise FileNotFoundError(f"None of {', '.join(candidates)} is in {source_dir}")

    def read(
        self, spark: SparkSession, source_dir: str, file_name: str | None = None
    ) -> DataFrame:
        """Read raw rows from the path returned by ``locate``."""
        return self.read_path(spark, self.locate(spark, source_dir, file_name))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read raw rows from ``path``, inferring the format from its extension (default: Parquet).

        Text files are parsed as strictly as deliveries. Malformed lines are dropped rather than
        returned as empty or partial records; use ``rejected_lines`` to retrieve them.
        """
        file_format = _infer_format(path)
        if file_format == "sas7bdat":
            return read_sas(spark, path, self.schema)
        if file_format in _TEXT_FORMATS:
            return deliveries.filter_accepted(self._decode_files(spark, path)).select(
                self.schema.names
            )
        return spark.read.schema(self.schema).format(file_format).load(path)

    def rejected_lines(self, spark: SparkSession, path: str) -> DataFrame | None:
        """Return the lines ``read_path`` rejects, with reasons, or None for non-text formats."""
        if _infer_format(path) not in _TEXT_FORMATS:
            return None
        accepted_count, rejected_df = deliveries.count_accepted_and_get_rejects(
            self._decode_files(spark, path)
        )
        rejected_count = rejected_df.count()
        level = logging.WARNING if rejected_count else logging.INFO
        log.log(
            level,
            "%s: %d lines read, %d rejected",
            self.name,
            accepted_count + rejected_count,
            rejected_count,
        )
        return rejected_df

    def read_delivery(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the text delivery as rows of (file_name, line_no, line_text)."""
        path = files.resolve_path(source_dir, self.delivery)
        if files.exists(spark, f"{path}.parquet"):
            return spark.read.schema(schemas.LINES).parquet(f"{path}.parquet")
        return deliveries.read_lines(spark, path)

    def decode(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines into this source's columns, with any rejection reason in ``problem``."""
        if self.text_format == "json":
            return deliveries.decode_json(lines_df, self.schema)
        if self.columns_by_header:
            return deliveries.decode_csv_by_header(
                lines_df, self.schema, self.separator
            )
        return deliveries.decode_csv(lines_df, self.schema, self.separator)

    def _decode_files(self, spark: SparkSession, path: str) -> DataFrame:
        file_format = _infer_format(path)
        return deliveries.decode_files(
            spark, path, file_format, replace(self, text_format=file_format).decode
        )


def _infer_format(path: str) -> str:
    extensions = path.rstrip("/").rpartition("/")[2].lower().split(".")[1:]
    return next((ext for ext in reversed(extensions) if ext in FORMATS), "parquet")


ARRIVALS = Source(
    "i94_arrivals",
    schemas.ARRIVALS,
    key=schemas.ARRIVAL_KEY,
    delivery="arrival_csv_lines",
    columns_by_header=True,
)
COUNTRY_CODES = Source(
    "country_codes",
    schemas.COUNTRY_CODES,
    key=schemas.COUNTRY_CODE_KEY,
    columns_by_header=True,
)
TEMPERATURES = Source(
    "city_temperatures",
    schemas.TEMPERATURES,
    key=schemas.TEMPERATURE_KEY,
    delivery="temperature_csv_lines",
)
DEMOGRAPHICS = Source(
    "city_demographics",
    schemas.DEMOGRAPHICS,
    key=schemas.DEMOGRAPHICS_KEY,
    delivery="demographics_csv_lines",
    separator=";",
)
AIRPORTS = Source(
    "airport_codes",
    schemas.AIRPORTS,
    key=schemas.AIRPORT_KEY,
    delivery="airport_json_lines",
    text_format="json",
)

SOURCES = (ARRIVALS, COUNTRY_CODES, TEMPERATURES, DEMOGRAPHICS, AIRPORTS)

# Sources that are cleaned and have text deliveries; the country code lookup is used as is.
DATA_SETS = (ARRIVALS, TEMPERATURES, DEMOGRAPHICS, AIRPORTS)


def get_source(name: str) -> Source:
    """Look up a source by name."""
    for source in SOURCES:
        if source.name == name:
            return source
    raise ValueError(
        f"{name} is not one of {', '.join(source.name for source in SOURCES)}"
    )
