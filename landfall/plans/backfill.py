"""Resumable backfill of deliveries into the star schema."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.dimensions import get_residence_codes
from landfall.operators.frames import count_by, or_zero, union_all
from landfall.plans.fact_table import DELIVERY_PARTITIONS
from landfall.plans.layout import COUNTRY
from landfall.plans.star import StarLoad
from landfall.sources import files
from landfall.sources.catalog import ARRIVALS
from landfall.workspace import output_folder, run_concurrently

log = logging.getLogger(__name__)

MAX_CONCURRENT_DELIVERIES = 8

_LEDGER_SCHEMA = StructType().add("delivery", "string").add("rows_read", "long")


@dataclass(frozen=True)
class Backfill:
    """Backfills the star schema in ``output_dir``, tracking completed deliveries in a ledger.

    Writes are idempotent: a delivery overwrites its own partitions within each month of the fact
    table and inserts only new dimension rows. The ledger is updated last, so unrecorded deliveries
    are loaded on the next run. ``source_dir`` holds the code list and temperatures used to maintain
    the country dimension, and is required if that dimension exists.
    """

    spark: SparkSession
    output_dir: str
    source_dir: str | None = None

    def __post_init__(self) -> None:
        if not self.source_dir and COUNTRY.exists(self.spark, self.output_dir):
            raise ValueError(
                "This star has countries; give the source folder with their names"
            )

    @property
    def ledger_path(self) -> str:
        """The directory with one small JSON file per completed delivery."""
        return f"{self.output_dir}/finished_deliveries"

    def finished(self) -> set[str]:
        """Return the names of the deliveries recorded in the ledger."""
        names = files.list_names(self.spark, self.ledger_path)
        return {name.removesuffix(".json") for name in names}

    def load(
        self,
        deliveries: Mapping[str, str],
        side_by_side: int = MAX_CONCURRENT_DELIVERIES,
    ) -> None:
        """Write and record the pending ``deliveries``, a mapping of name to path, in order.

        Up to ``side_by_side`` are written concurrently, so straggler tasks don't leave the cluster
        idle. An interruption loses at most the current batch. A delivery whose rows have since been
        overwritten by a full load is reloaded.
        """
        completed = self.finished()
        fact = self._load.fact_table()
        loaded = set(filter(fact.has_delivery, completed & deliveries.keys()))
        pending = [
            (name, path) for name, path in deliveries.items() if name not in loaded
        ]
        log.info("Skipping %d finished deliveries", len(deliveries) - len(pending))
        for batch in batched(pending, side_by_side):
            for name, rows_read in self.write(dict(batch)).items():
                if name not in completed:
                    self.record(name, rows_read)

    def write(self, deliveries: Mapping[str, str]) -> dict[str, int]:
        """Write ``deliveries`` without updating the ledger; return each one's input row count."""
        fact = self._load.fact_table()
        fact.convert()

        def read_delivery(name: str, path: str) -> DataFrame:
            directory, _, file_name = path.rstrip("/").rpartition("/")
            overrides = {
                "source_dir": directory or ".",
                "file_names": {ARRIVALS.name: file_name},
            }
            return replace(self._load, **overrides, delivery=name).read(ARRIVALS)

        raw_dfs = run_concurrently(
            self.spark, [partial(read_delivery, *pair) for pair in deliveries.items()]
        )
        fact.add_visa_types(union_all(raw_dfs))
        write_tasks = [
            partial(fact.replace_delivery, *pair) for pair in zip(raw_dfs, deliveries)
        ]
        rows_read = run_concurrently(self.spark, write_tasks)
        written_df = fact.read().where(F.col("delivery").isin(*deliveries))
        self._load.extend_calendar(written_df)
        if self.source_dir:
            self._load.extend_country(get_residence_codes(written_df))
        return dict(zip(deliveries, rows_read, strict=True))

    def record(self, name: str, rows_read: int) -> None:
        """Record a delivery as completed in the ledger."""
        entry = {"delivery": name, "rows_read": rows_read}
        files.write_record(self.spark, f"{self.ledger_path}/{name}.json", entry)

    def summary(self) -> DataFrame:
        """Count rows read, rows stored and first-seen dates (by name order) per ledger entry."""
        ledger = self.spark.read.schema(_LEDGER_SCHEMA).json(
            [self.ledger_path] if self.finished() else []
        )
        delivery_stats = (
            count_by(
                self._load.fact_table().read(missing_ok=True), "delivery", "arrdate"
            )
            .withColumn("first", F.min("delivery").over(Window.partitionBy("arrdate")))
            .groupBy("delivery")
            .agg(
                F.sum("arrivals").alias("rows_stored"),
                F.expr(
                    "count_if(arrdate IS NOT NULL AND delivery = first) AS new_dates"
                ),
            )
        )
        return ledger.join(delivery_stats, "delivery", "left").select(
            "delivery", "rows_read", or_zero("rows_stored"), or_zero("new_dates")
        )

    @property
    def _load(self) -> StarLoad:
        return StarLoad(
            self.spark, self.source_dir or "", self.output_dir, {}, DELIVERY_PARTITIONS
        )


def delivery_backfill(
    spark: SparkSession,
    deliveries_dir: str,
    output_dir: str | None = None,
    side_by_side: int = MAX_CONCURRENT_DELIVERIES,
    source_dir: str | None = None,
) -> DataFrame:
    """Load every arrival file in a directory in name order, skipping those loaded by earlier runs.

    Each file is added to the fact table and dimensions; names for new countries come from the
    sources in ``source_dir``. Returns one row per file with ``rows_read``, ``rows_stored`` after
    cleaning, and the number of ``new_dates`` it introduced.
    """
    names = files.list_names(spark, deliveries_dir)
    backfill = Backfill(spark, output_folder(spark, output_dir), source_dir)
    backfill.load(
        {name: files.resolve_path(deliveries_dir, name) for name in names}, side_by_side
    )
    return backfill.summary()
