"""Collect row counts while a table is written, avoiding extra passes over the data."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class ObservedMetrics:
    """Aggregate metrics collected by the first action that runs on ``self.frame``."""

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._source = df
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._observation = Observation()
        self.frame = df.observe(self._observation, *self._aggregates)

    def values(self) -> dict[str, int]:
        """Return the metrics by name. Call this only after the action has run."""
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = {}
        # Spark discards the observations on a branch of the plan that turned out to be empty.
        return metrics or self._source.agg(*self._aggregates).first().asDict()


class RowCountTracker:
    """Tracks the row count after each step of a pipeline."""

    def __init__(self, subject: str):
        self.subject = subject
        self._steps: dict[str, ObservedMetrics] = {}

    def count(self, df: DataFrame, step: str) -> DataFrame:
        """Observe the row count of ``df`` as ``step``; later steps must use the returned frame."""
        self._steps[step] = ObservedMetrics(df, rows=F.count("*"))
        return self._steps[step].frame

    def report(self) -> dict[str, int]:
        """Log and return the row count per step. Call this after the output has been written."""
        counts = {
            step: observed.values()["rows"] for step, observed in self._steps.items()
        }
        messages, previous_count = [], None
        for step, row_count in counts.items():
            removed = (
                ""
                if previous_count is None
                else f" ({previous_count - row_count:,} removed)"
            )
            messages.append(f"{row_count:,} {step}{removed}")
            previous_count = row_count
        log.info("%s: %s", self.subject, ", ".join(messages))
        return counts
