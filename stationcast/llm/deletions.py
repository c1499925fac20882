"""Apply a deletion list to a document table without shuffling the text.

A list small enough to broadcast is applied with an anti join. For a larger list, that join would
shuffle every document. If the table is backed by Parquet files, the list is instead bucketed by each
document's source row block, and a task scanning a block looks up only that block's entries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.documents import pack_row_struct, document_key
from stationcast.operators.joins import fits_broadcast
from stationcast.sources import filesystem
from stationcast.sources.task_files import list_folder_entries, open_random_access
from stationcast.sources.workspace import materialize, scratch_path
from stationcast.tasks import task_count

_BLOCK_BITS = 16


def source_block_id(docs: DataFrame) -> Column | None:
    """Return a hash of each row's source file and row block, or None if the source is not Parquet."""
    try:
        metadata = docs.metadataColumn("_metadata")
        block_id = F.xxhash64(
            metadata["file_path"], F.shiftright(metadata["row_index"], _BLOCK_BITS)
        )
        docs.select(block_id)
    except AnalysisException:
        return None
    return block_id


def apply_deletions(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the documents not in ``deletions``, as ``row`` and ``key`` columns.

    ``deletions`` must pair each ``key`` with its ``block`` from :func:`source_block_id`.
    """
    block_col = source_block_id(docs)
    deletions = materialize(deletions)
    if block_col is None or fits_broadcast(deletions):
        return pack_row_struct(docs, key=document_key()).join(
            deletions, "key", "left_anti"
        )

    spark = docs.sparkSession
    scratch_dir = scratch_path(spark, "deletions")
    n_buckets = task_count(spark)
    bucketed_df = deletions.select(
        "block",
        F.to_json("key").alias("name"),
        F.pmod("block", n_buckets).alias("bucket"),
    )
    bucketed_df.repartition("bucket").write.partitionBy("bucket").parquet(scratch_dir)
    existing_buckets = set(filesystem.list_names(spark, scratch_dir))

    @F.arrow_udf("boolean")
    def is_deleted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cache = {}
        for block_ids, keys in batches:
            delete_mask = np.zeros(len(keys), bool)
            for block_id in block_ids.unique().to_pylist():
                if block_id not in cache:
                    bucket = f"bucket={block_id % n_buckets}"
                    cache = {
                        block_id: (
                            list(
                                _read_deletion_entries(
                                    f"{scratch_dir}/{bucket}", block_id
                                )
                            )
                            if bucket in existing_buckets
                            else []
                        )
                    }
                delete_mask |= np.asarray(
                    pc.is_in(keys, pa.chunked_array(cache[block_id], pa.string()))
                )
            yield pa.array(delete_mask)

    keyed_df = pack_row_struct(docs, key=document_key(), block=block_col)
    return keyed_df.filter(~is_deleted("block", F.to_json("key"))).drop("block")


def _read_deletion_entries(bucket_dir: str, block_id: int) -> Iterator[pa.Array]:
    for filename, _ in list_folder_entries(bucket_dir):
        if filename.endswith(".parquet"):
            with open_random_access(f"{bucket_dir}/{filename}") as file:
                for batch in pq.ParquetFile(file).iter_batches(use_threads=False):
                    yield batch["name"].filter(pc.equal(batch["block"], block_id))
