"""Store documents as compressed token ids, with random access to each document.

A store is a folder. ``ids`` contains the block files (see ``frame_of_reference``), the ``documents``
table maps each document to a file and offset, and the ``files`` table maps each file to its offset in
the global token stream. ``files`` is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm.documents import (
    limit_arrow_batch_size,
    chunked,
    returning_memory,
    to_utf8_bytes,
)
from stationcast.llm.frame_of_reference import PERCENTILE, BlockWriter, read_ids
from stationcast.llm.offsets import with_offsets
from stationcast.llm.tokenizing import pack_ids, build_text_encoder
from stationcast.operators.joins import join_lookup
from stationcast.sources import filesystem
from stationcast.sources.task_files import (
    create_file,
    new_file_name,
    open_random_access,
)
from stationcast.tasks import task_count

FILE_IDS = 2**28

_FILE_DOCUMENTS = 2**18
_BYTES_AT_ONCE = 12 * 2**20
_IDS_PER_READ = 2**21
_ENTRY = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "file_order": pa.string(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order_by: Sequence[str] = ("doc_id",),
    percentile: float = PERCENTILE,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder.

    Documents are sorted by ``order_by``, nulls first, and the text hash breaks ties. If ``order_by``
    is empty, the source order is preserved without a shuffle. A file is closed once it reaches
    ``file_ids`` ids. Null or empty text produces only ``end_id``, duplicate rows are all written,
    other columns are ignored, and empty input produces an empty store.
    """
    limit_arrow_batch_size(docs)
    spark = docs.sparkSession
    ids_folder = f"{filesystem.qualify_path(spark, folder)}/ids"
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_token_bytes = pack_ids([end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            tuple(cell.as_py() for cell in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        encode = build_text_encoder(tokenizer_json)
        for chunk in chunked(rows, _BYTES_AT_ONCE, lambda row: len(row[2]) + 100):
            split_keys, doc_ids, texts = zip(*chunk)
            yield from zip(split_keys, doc_ids, encode(texts))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition id column would be constant-folded to 0 for a local relation.
        partition_id = TaskContext.get().partitionId()
        for split_key, split_docs in groupby(tokenize_batches(batches), itemgetter(0)):
            for file_index, first_doc in enumerate(split_docs):
                file_name = new_file_name(".pfor")
                file_order = f"{split_key}\0{partition_id:09d}\0{file_index:09d}"
                entries = []
                with create_file(f"{ids_folder}/{file_name}") as file:
                    writer = BlockWriter(file, percentile)
                    for _, doc_id, ids in chain([first_doc], split_docs):
                        offset = writer.n_ids
                        writer.append(ids + end_token_bytes)
                        entries.append(
                            (
                                doc_id,
                                file_name,
                                file_order,
                                offset,
                                writer.n_ids - offset,
                            )
                        )
                        if writer.n_ids >= file_ids or len(entries) >= _FILE_DOCUMENTS:
                            break
                    writer.finish()
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(_ENTRY))
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from write_files(batches)

    entry_schema = from_arrow_schema(_ENTRY)
    _partition_in_order(docs, order_by).mapInArrow(
        write_partition, entry_schema
    ).write.parquet(f"{folder}/documents")
    entries = spark.read.schema(entry_schema).parquet(f"{folder}/documents")
    files = entries.groupBy("file", "file_order").agg(F.sum("n_tokens").alias("n_ids"))
    with_offsets(files, ["file_order"], {"first_id": "n_ids"}).write.parquet(
        f"{folder}/files"
    )


def read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, token stream ``start``, ``n_tokens``, ``path`` and ``offset``."""
    entries = spark.read.schema(from_arrow_schema(_ENTRY)).parquet(
        f"{folder}/documents"
    )
    files = spark.read.schema("file string, first_id bigint").parquet(f"{folder}/files")
    path = F.concat(F.lit(f"{filesystem.qualify_path(spark, folder)}/ids/"), "file")
    return join_lookup(entries.drop("file_order"), files, ["file"], "offset").select(
        "doc_id",
        F.expr("first_id + offset AS start"),
        "n_tokens",
        path.alias("path"),
        "offset",
    )


def read_tokens(index: DataFrame, packed: bool = False) -> DataFrame:
    """Add ``ids`` to any subset of ``read_document_index`` rows, reading only the blocks around them.

    Token ids are returned as an array or, if ``packed``, as binary little-endian 32-bit integers.
    """
    locations = index.select("doc_id", "start", "n_tokens", "path", "offset")

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, starts = batch["path"].to_pylist(), batch["offset"].to_numpy()
            stops = starts + batch["n_tokens"].to_numpy()
            read_groups = groupby(
                range(len(paths)), lambda i: (paths[i], starts[i] // _IDS_PER_READ)
            )
            for (path, _), row_indices in read_groups:
                row_indices = list(row_indices)
                read_start = int(starts[row_indices[0]])
                with open_random_access(path) as file:
                    ids = read_ids(file, read_start, int(stops[row_indices[-1]]))
                tokens_per_doc = [
                    ids[starts[i] - read_start : stops[i] - read_start]
                    for i in row_indices
                ]
                values = [
                    tokens.tobytes() if packed else tokens.astype(np.int64)
                    for tokens in tokens_per_doc
                ]
                yield batch.slice(row_indices[0], len(row_indices)).append_column(
                    "ids", pa.array(values)
                )

    ids_type = "binary" if packed else "array<bigint>"
    return (
        locations.repartition(
            task_count(index.sparkSession),
            "path",
            F.expr(f"offset div {_IDS_PER_READ}"),
        )
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_ranges, f"{locations.schema.toDDL()}, ids {ids_type}")
    )


def _partition_in_order(docs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return ids and texts in contiguous splits, ordered by split key (``stretch``), then partition id."""

    def select_with_split_key(df: DataFrame, *key_cols: Column) -> DataFrame:
        split_key = F.concat_ws("\0", *key_cols)
        return df.select(
            split_key.alias("stretch"),
            F.col("doc_id").cast("bigint"),
            to_utf8_bytes("text").alias("text"),
        )

    if order_by:
        sort_cols = [*order_by, F.xxhash64("text")]
        return select_with_split_key(
            docs.repartitionByRange(
                task_count(docs.sparkSession), *sort_cols
            ).sortWithinPartitions(*sort_cols)
        )
    try:
        # Spark assigns file splits by size, so partition ids alone do not reflect the source order.
        return select_with_split_key(
            docs,
            F.input_file_name(),
            F.format_string("%019d", F.input_file_block_start()),
        )
    except AnalysisException:
        # Joined rows have no single input file, so fall back to partition order.
        return select_with_split_key(docs)
