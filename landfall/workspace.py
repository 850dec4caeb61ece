"""Utilities for materializing intermediate results and running independent steps concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="landfall-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the ``chosen`` output directory, or a unique path under the shared directory."""
    if chosen:
        return chosen.rstrip("/")
    return f"{shared_folder(spark)}/landfall-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet. Use instead of ``materialize`` for iterative self-joins.

    A checkpoint retains Spark's size estimate, and each join multiplies estimates. After a dozen
    iterations the estimate has millions of digits and planning stalls. Parquet has an actual size.
    """
    path = output_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so small jobs use task slots left idle by large ones.

    Results are returned in the order of ``steps``, and the first failure is raised. The steps
    inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
