"""Recommended SparkSession configuration. The jobs also work with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up a job's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "landfall") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS`` applied; callers set master, memory and credentials."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
