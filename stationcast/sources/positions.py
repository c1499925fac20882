"""Recover line numbers for files that Spark reads in parallel splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.operators.sequences import with_running_totals


def with_line_numbers(
    scan_df: DataFrame,
    keys: Sequence[str],
    *file_order: Column,
    is_divided: Column | None = None
) -> DataFrame:
    """Add a 1-based ``line_no`` per key. ``scan_df`` must come directly from a file scan.

    If a key spans several files, ``file_order`` defines their sort order. No task holds more than
    one split. Lines per split are counted in a second scan, which the ``is_divided`` predicate can
    restrict to keys that may span multiple splits.
    """
    split_key = F.struct(*file_order, F.col("_metadata.file_block_start"))
    indexed_df = scan_df.withColumns(
        {"_split": split_key, "_in_split": F.monotonically_increasing_id()}
    )
    multi_split_df = (
        None
        if is_divided is None
        else scan_df.filter(is_divided).withColumn("_split", split_key)
    )
    numbered_df = with_running_totals(
        indexed_df, keys, "_split", "_in_split", {"line_no": F.lit(1)}, multi_split_df
    )
    return numbered_df.drop("_split", "_in_split")
