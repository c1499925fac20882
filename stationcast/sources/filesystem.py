"""Small-file I/O and listing helpers for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def describe_path(spark: SparkSession, path: str) -> dict:
    """Return the path, file count and size in bytes of a file or folder, for logging."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return {
        "path": path,
        "n_files": summary.getFileCount(),
        "n_bytes": summary.getLength(),
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against Spark's default scheme and working directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def find_first_data_file(spark: SparkSession, folder: str) -> str:
    """Return the name of the first file found under a folder, or an empty string. Skips marker and hidden files."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return ""
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return ""


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    fs, hadoop_path = _make_new_folder(spark, parent, prefix)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    fs, hadoop_path = _make_new_folder(spark, parent, prefix)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def start_checkpoint(spark: SparkSession, rows: RDD) -> Callable[[], None]:
    """Mark ``rows`` for checkpointing by the next job and return a callback that deletes the checkpoint folder."""
    if rows.isCheckpointed():
        raise ValueError("The rows have a checkpoint already")
    rows.checkpoint()

    def delete_checkpoint() -> None:
        if folder := rows.getCheckpointFile():
            fs, hadoop_path = _resolve(spark, folder)
            fs.delete(hadoop_path, True)

    return delete_checkpoint


def _make_new_folder(spark: SparkSession, parent: str, prefix: str):
    fs, hadoop_path = _resolve(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
