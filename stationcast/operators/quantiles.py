"""Exact percentiles of groups that are too large to sort in one task.

Values are counted in order-preserving bins. The cumulative counts identify the bin that contains
the target rank, and only that bin's distinct values are then sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numbers import log_scale_bin

_BIN_RESOLUTION = 1_024


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each distinct non-null ``value`` per key, with its ``bin`` and frequency ``n``."""
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("n"))
        .withColumn("bin", log_scale_bin("value", _BIN_RESOLUTION))
    )


def find_percentile_bins(
    bin_counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Find each percentile's bin and its ``rank`` within that bin, given counts ``n`` per key and ``bin``."""
    bins_with_totals = bin_counts.withColumn(
        "n_values", F.sum("n").over(Window.partitionBy(*keys))
    )
    candidates = (
        _with_preceding_count(bins_with_totals, keys, "bin")
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .withColumn("rank", F.expr("(percentile * n_values + 99) div 100 - n_before"))
    )
    return candidates.filter("rank BETWEEN 1 AND n").select(
        *keys, "percentile", "n_values", "bin", "rank"
    )


def values_at_ranks(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the ``value`` at the target ``rank`` from the value counts in each percentile's bin."""
    return (
        _with_preceding_count(candidates, [*keys, "percentile"], "value")
        .filter("rank - n_before BETWEEN 1 AND n")
        .select(*keys, "percentile", "n_values", "value")
    )


def exact_percentiles(
    value_counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the ``ceil(p * n_values / 100)``-th smallest ``value`` for each key and ``percentile`` p.

    ``value_counts`` is the output of :func:`count_values` and is read twice.
    """
    bin_counts = value_counts.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))
    percentile_bins = find_percentile_bins(bin_counts, keys, percentiles)
    return values_at_ranks(value_counts.join(percentile_bins, [*keys, "bin"]), keys)


def _with_preceding_count(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumn(
        "n_before", F.sum("n").over(cumulative_window) - F.col("n")
    )
