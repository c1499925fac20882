"""Partial dependence for tree models, computed from per-leaf row counts."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A split condition: feature index, threshold, and whether the value must be <= the threshold.
Condition = tuple[int, float, bool]
# A leaf's contribution to the prediction, and the conditions on its decision path.
Leaf = tuple[float, tuple[Condition, ...]]

_ALWAYS_TRUE: Condition = (-1, math.nan, False)
_REGIONS_PER_BATCH = 256


def compute_partial_dependence(
    df: DataFrame, leaves: Sequence[Leaf], grid_points: Sequence[tuple[int, float]]
) -> tuple[list[float], int]:
    """Return the mean prediction over ``df`` for each ``(column index, value)``, and the row count.

    With a feature fixed, a row reaches a leaf if the value meets the leaf's conditions on that feature
    and the row meets the others. Counting those rows once is exactly equivalent to rescoring every row.
    """
    condition_ids = {_ALWAYS_TRUE: 0}
    # Each path is padded with at least one _ALWAYS_TRUE, a placeholder for the features it does not test.
    paths = np.zeros((len(leaves), 1 + max(len(path) for _, path in leaves)), np.int32)
    for encoded_path, (_, path) in zip(paths, leaves):
        encoded_path[: len(path)] = [
            condition_ids.setdefault(condition, len(condition_ids))
            for condition in path
        ]
    features, thresholds, is_left = (
        np.array(field)[paths] for field in zip(*condition_ids)
    )
    masked_paths = np.where(
        features[:, :, None] == features[:, None, :], 0, paths[:, None, :]
    ).reshape(paths.size, -1)
    empty_path = np.zeros_like(masked_paths[:1])
    regions, region_ids = np.unique(
        np.sort(np.vstack([empty_path, masked_paths])), axis=0, return_inverse=True
    )
    counts = _count_rows(df, list(condition_ids), regions)[region_ids.ravel()]
    n_rows = int(counts[0])
    leaf_counts = counts[1:].reshape(paths.shape)
    leaf_values = np.array([value for value, _ in leaves])

    def compute_mean_prediction(feature_idx: int, grid_value: float) -> float:
        tests_feature = features == feature_idx
        is_reachable = (~tests_feature | ((grid_value <= thresholds) == is_left)).all(
            axis=1
        )
        path_positions = np.where(
            tests_feature.any(axis=1), tests_feature.argmax(axis=1), -1
        )
        return (
            math.fsum(
                leaf_values
                * is_reachable
                * leaf_counts[np.arange(len(leaves)), path_positions]
            )
            / n_rows
        )

    return [compute_mean_prediction(*point) for point in grid_points], n_rows


def _count_rows(
    df: DataFrame, conditions: Sequence[Condition], regions: np.ndarray
) -> np.ndarray:
    """Count the rows in each region, where a region is an array of indices into ``conditions``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(regions), np.int64)
        for batch in batches:
            columns = [column.to_numpy().astype(float) for column in batch.columns]
            # Pack one bit per row and condition, so each bitwise operation evaluates 64 rows.
            masks = np.array(
                [
                    np.packbits((columns[i] <= threshold) == is_left)
                    for i, threshold, is_left in conditions
                ]
            )
            bitsets = np.pad(masks, ((0, 0), (0, -masks.shape[1] % 8))).view(np.uint64)
            for start in range(0, len(regions), _REGIONS_PER_BATCH):
                chunk = slice(start, start + _REGIONS_PER_BATCH)
                in_region = np.bitwise_and.reduce(bitsets[regions[chunk]], axis=1)
                counts[chunk] += np.bitwise_count(in_region).sum(axis=1, dtype=np.int64)
        yield pa.record_batch({"region": np.arange(len(regions)), "n": counts})

    totals_df = (
        df.mapInArrow(count_partition, "region bigint, n bigint")
        .groupBy("region")
        .agg(F.sum("n").alias("n"))
    )
    return totals_df.toArrow().sort_by("region")["n"].to_numpy()
