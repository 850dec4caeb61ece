"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

import json
import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any entry in ``directory`` matches the glob ``pattern``."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    fs, jvm_path = hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return bool(fs.globStatus(jvm_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in ``directory``, or an empty list if it doesn't exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jvm_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write ``record`` to a new file as a single JSON line."""
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, temp_path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(bytearray(json.dumps(record) + "\n", "utf-8"))
    rename(spark, temp_path, path)


def read_record(spark: SparkSession, path: str) -> dict:
    """Read a JSON record written by ``write_record``."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return json.loads(stream.readAllBytes())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.rename(jvm_path, hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def partition_folder(table_path: str, **values: object) -> str:
    """Build a Hive-style partition path, escaping ``values`` so that Spark can read them back."""

    def escape(value: object) -> str:
        return re.sub(
            r"[^\w.\-\x80-\U0010ffff]",
            lambda match: f"%{ord(match[0]):02X}",
            str(value),
        )

    return "/".join(
        [table_path, *(f"{name}={escape(value)}" for name, value in values.items())]
    )


def resolve_path(directory: str, name: str) -> str:
    """Resolve ``name`` against ``directory``, leaving absolute paths and URIs unchanged."""
    return name if re.match(r"/|\w+:/", name) else f"{directory.rstrip('/')}/{name}"
