"""File and DataFrame checksums for tracking data lineage."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.operators.joins import join_lookup
from stationcast.sources import filesystem
from stationcast.sources.tables import create_small_dataframe
from stationcast.sources.task_files import list_folder_entries, open_random_access
from stationcast.sources.workspace import materialize
from stationcast.tasks import register_module_by_value, task_count

register_module_by_value(__name__)

_READ_CHUNK_BYTES = 2**22
_LISTING_SCHEMA = "file_id string, n_bytes bigint"


def fingerprint_texts(files: DataFrame) -> DataFrame:
    """Return each file's size, MD5 digest and duplicate info, computed from its ``file_text``."""
    digests = files.selectExpr(
        "file_id",
        "file_name",
        "bigint(octet_length(file_text)) AS n_bytes",
        "md5(file_text) AS data_md5",
    )
    return _with_duplicate_info(digests)


def fingerprint_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, MD5 digest and duplicate info of each file under a folder. ``file_id`` is the file path.

    Executors list the folders and stream the files, so this scales to any file count and size. Names
    starting with a dot or an underscore are skipped, matching Spark's readers.
    """
    return _with_duplicate_info(_compute_file_digests(spark, folder))


def path_md5(spark: SparkSession, path: str) -> str:
    """Sum the MD5 digests of all files at or under a path, modulo 2^128. A single file yields its own digest."""
    digest_words = [
        F.conv(F.substring("data_md5", start, 8), 16, 10).cast("long")
        for start in (25, 17, 9, 1)
    ]
    word_sums = (
        _compute_file_digests(spark, path).agg(*map(F.sum, digest_words)).first()
    )
    return f"{sum((word_sum or 0) << 32 * i for i, word_sum in enumerate(word_sums)) % 2**128:032x}"


def content_digest(df: DataFrame) -> str:
    """Return a digest of a DataFrame's contents, independent of row order and file layout."""
    # xxhash64 skips nulls, so without the null flags a value could move to a null column without changing the hash.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    hash_sum = F.sum(row_hash.cast("decimal(20, 0)"))
    return df.agg(F.md5(F.concat_ws(":", F.count("*"), hash_sum))).first()[0]


def _compute_file_digests(spark: SparkSession, path: str) -> DataFrame:
    size = (
        filesystem.describe_path(spark, path)["n_bytes"]
        if filesystem.is_file(spark, path)
        else None
    )
    entries = level = create_small_dataframe(
        spark, [(filesystem.qualify_path(spark, path), size)], _LISTING_SCHEMA
    )
    while not (folders := level.filter("n_bytes IS NULL")).isEmpty():
        level = materialize(
            folders.repartition(task_count(spark), "file_id").mapInArrow(
                _list_folders, _LISTING_SCHEMA
            )
        )
        entries = entries.unionByName(level)
    files = entries.filter("n_bytes IS NOT NULL").repartition(
        task_count(spark), "file_id"
    )
    digest = F.arrow_udf(_stream_md5, "string")("file_id")
    return files.select(
        "file_id",
        F.substring_index("file_id", "/", -1).alias("file_name"),
        "n_bytes",
        digest.alias("data_md5"),
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (
        folder for batch in batches for folder in batch["file_id"].to_pylist()
    ):
        sizes = {
            f"{folder}/{name}": size
            for name, size in list_folder_entries(folder)
            if name[0] not in "._"
        }
        yield pa.record_batch(
            {
                "file_id": pa.array(sizes.keys(), pa.string()),
                "n_bytes": pa.array(sizes.values(), pa.int64()),
            }
        )


def _stream_md5(paths: pa.Array) -> pa.Array:
    digests = [hashlib.md5(usedforsecurity=False) for _ in paths]
    for path, digest in zip(paths.to_pylist(), digests):
        with open_random_access(path) as file:
            while chunk := file.read(_READ_CHUNK_BYTES):
                digest.update(chunk)
    return pa.array([digest.hexdigest() for digest in digests], pa.string())


def _with_duplicate_info(digests: DataFrame) -> DataFrame:
    digests = materialize(digests)
    duplicates = (
        digests.groupBy("data_md5")
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return join_lookup(digests, duplicates, ["data_md5"], "file_id", "left").selectExpr(
        *digests.columns,
        "coalesce(first_file_id, file_id) AS first_file_id",
        "coalesce(n_copies, 1) AS n_copies",
    )
