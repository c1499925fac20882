"""Shared helpers for the text operators: document keys, row packing, chunking and memory management."""

import ctypes
import gc
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21
_SLICE_BYTES = 2**20
_SPACE = re.compile(rb"\s")


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Set a small Arrow batch size on the session, unless a size is already configured.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release a worker's unused memory to the OS before and after a memory-intensive task.

    Workers are reused across tasks, and each allocator would otherwise retain its peak allocation.
    """

    def release_memory() -> None:
        gc.collect()
        pa.default_memory_pool().release_unused()
        if os.name == "posix" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
            libc.malloc_trim(0)

    release_memory()
    yield
    release_memory()


def document_key() -> Column:
    """Build a join key that is equal for duplicate rows but distinguishes texts with the same or null ``doc_id``."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def pack_row_struct(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_cols``, which replace any columns of the same name."""
    field_names = df.schema["row"].dataType.names
    original_cols = [
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in extra_cols
    ]
    return df.select(*original_cols, *extra_cols)


def iter_word_chunks(data: bytes) -> Iterator[list[bytes]]:
    """Split ``data`` on ASCII whitespace, yielding the words in chunks of about 1 MB."""
    start = 0
    while start < len(data):
        separator = _SPACE.search(data, start + _SLICE_BYTES)
        end = separator.start() if separator else len(data)
        yield data[start:end].split()
        start = end


def chunked(
    items: Iterable, target_size: int, size_fn: Callable = len
) -> Iterator[list]:
    """Group consecutive items into lists, yielding each once its total size reaches or exceeds ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
