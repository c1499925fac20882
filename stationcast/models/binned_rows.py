"""Cache binned training rows across the cluster (one byte per feature) and build residual histograms per tree node."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from stationcast.sources import filesystem
from stationcast.tasks import register_module_by_value

register_module_by_value(__name__)

# One feature in a block of rows: (bins, row indices, most frequent bin). Sparse features store only
# the rows outside the most frequent bin. Dense features store every row and have None for the indices.
Feature = tuple[np.ndarray, np.ndarray | None, int]
# (features, row hashes, residuals)
Block = tuple[Sequence[Feature], np.ndarray, np.ndarray]
# Maps a feature index to its dense column of bins in a block.
Columns = Callable[[int], np.ndarray]
# (feature, threshold bin) per node. Node i routes rows above the threshold to node 2i + 2, the rest to 2i + 1.
Splits = list[tuple[int, int]]
# A completed tree's splits and each leaf's contribution to the prediction.
Step = tuple[Splits, np.ndarray]
# A partially grown tree's splits and the odd multiplier applied to row hashes for subsampling.
PendingTree = tuple[Splits, int]

_CHUNK_ROWS = 1024
_CHUNKS_PER_BLOCK = 256
# Sized so that the rows stay in the CPU cache while one feature's histograms are accumulated.
_ROWS_PER_SWEEP = 2**14
_LEAST_USUAL_SHARE = 0.6
# Routing a row through the trees costs about as much as aggregating it for this many features.
_ROUTING_COST = 24
_VALUES_PER_TASK_START = 2**21
_MOST_VALUES_PER_TASK = 2**28
_MOST_SUMS_AT_ONCE = 48
_STEPS_PER_CACHE = 10
_STEPS_PER_CHECKPOINT = 120
# With a serialized storage level, Spark would decompress all rows again in every job.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class BinnedRows:
    """Cached, binned training data. ``df`` must have a ``features`` array, a ``label`` and a 32-bit ``hash``."""

    def __init__(
        self, df: DataFrame, n_rows: int, bin_edges: Sequence[np.ndarray]
    ) -> None:
        self.spark = df.sparkSession
        self.n_bins = [1 + len(edges) for edges in bin_edges]
        n_partitions = _task_count(
            n_rows * (len(bin_edges) + _ROUTING_COST),
            self.spark.sparkContext.defaultParallelism,
        )
        chunks = df.mapInArrow(
            lambda batches: _iter_binned_chunks(batches, bin_edges),
            "bins binary, hashes binary, labels binary",
        )
        self.blocks = (
            chunks.repartition(n_partitions)
            .rdd.mapPartitions(_serialize_blocks)
            .persist(_CACHE_LEVEL)
        )
        self._pending: list[Step] = []
        self._n_steps = 0
        self._outdated: RDD | None = None
        self._checkpoint_removers: list[Callable[[], None]] = []

    def subtract(self, step: Step) -> None:
        """Subtract a completed tree's predictions from the residuals. The cache is only updated periodically."""
        self._pending.append(step)
        self._n_steps += 1

    def sums(
        self, pending_trees: Sequence[PendingTree], subsample: float
    ) -> list[np.ndarray]:
        """Compute a residual histogram per tree, indexed by leaf, feature and bin, in one job over all rows.

        Each entry is complex: the real part is the residual sum and the imaginary part is the row count.
        """
        if len(self._pending) >= _STEPS_PER_CACHE:
            self._catch_up()
        steps, n_bins = tuple(self._pending), self.n_bins

        def aggregate_partition(records: Iterable) -> Iterator[np.ndarray]:
            # Workers run garbage collection after every task. Freeze once to avoid rescanning loaded modules.
            if not gc.get_freeze_count():
                gc.freeze()
            total = 0
            for block in _deserialize_blocks(records, len(n_bins)):
                total += _compute_block_histograms(
                    block, steps, pending_trees, subsample, n_bins
                )
            if np.ndim(total):
                yield total.astype(np.complex64)

        def merge_histograms(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.add(left, right, dtype=complex)

        partials = self.blocks.mapPartitions(aggregate_partition)
        total = (
            partials.treeReduce(merge_histograms)
            if partials.getNumPartitions() > _MOST_SUMS_AT_ONCE
            else partials.reduce(merge_histograms)
        )
        self._release(checkpoints_kept=1)
        tree_ends = np.cumsum([len(splits) + 1 for splits, _ in pending_trees])
        padded = np.zeros((len(total), len(n_bins), max(n_bins)), complex)
        for feature, histogram in enumerate(
            np.split(total, np.cumsum(n_bins)[:-1], axis=1)
        ):
            padded[:, feature, : histogram.shape[1]] = histogram
        return np.split(padded, tree_ends[:-1])

    def close(self) -> None:
        """Unpersist the cached blocks and remove the checkpoints."""
        self.blocks.unpersist()
        self._release(checkpoints_kept=0)

    def _catch_up(self) -> None:
        steps, self._pending, self._outdated = self._pending, [], self.blocks
        n_features = len(self.n_bins)

        def update_partition(records: Iterable) -> Iterator:
            for features, hashes, residuals in _deserialize_blocks(records, n_features):
                yield from (
                    *features,
                    hashes,
                    _update_residuals(
                        residuals, _make_column_getter(features, len(hashes)), steps
                    ),
                )

        self.blocks = self.blocks.mapPartitions(update_partition).persist(_CACHE_LEVEL)
        if self._n_steps % _STEPS_PER_CHECKPOINT == 0:
            self._checkpoint_removers.append(
                filesystem.start_checkpoint(self.spark, self.blocks)
            )

    def _release(self, checkpoints_kept: int) -> None:
        if self._outdated is not None:
            self._outdated.unpersist()
            self._outdated = None
        while len(self._checkpoint_removers) > checkpoints_kept:
            self._checkpoint_removers.pop(0)()


def _task_count(n_values: int, cores: int) -> int:
    """Choose a task count that amortizes launch overhead, or full waves of size-capped tasks for large inputs."""
    if n_values > cores * _MOST_VALUES_PER_TASK:
        return cores * math.ceil(n_values / (cores * _MOST_VALUES_PER_TASK))
    return min(math.ceil(math.sqrt(n_values / _VALUES_PER_TASK_START)), cores)


def _iter_binned_chunks(
    batches: Iterator[pa.RecordBatch], bin_edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and yield rows in chunks small enough to repartition evenly."""
    for batch in batches:
        values = (
            batch["features"]
            .flatten()
            .to_numpy()
            .reshape(batch.num_rows, len(bin_edges))
        )
        labels, hashes = batch["label"].to_numpy(zero_copy_only=False), batch[
            "hash"
        ].to_numpy().astype(np.uint32)
        if not (np.isfinite(values).all() and np.isfinite(labels).all()):
            raise ValueError("Features and labels must be finite numbers")
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, values.T)], np.uint8
        )
        starts = range(0, batch.num_rows, _CHUNK_ROWS)
        yield pa.record_batch(
            {
                name: pa.array(
                    [
                        array[..., start : start + _CHUNK_ROWS].tobytes()
                        for start in starts
                    ],
                    pa.binary(),
                )
                for name, array in {
                    "bins": bins,
                    "hashes": hashes,
                    "labels": labels,
                }.items()
            }
        )


def _serialize_blocks(chunks: Iterable[Row]) -> Iterator:
    """Yield each block's features, hashes and residuals separately. Small records transfer to Python much faster."""
    for block_chunks in batched(chunks, _CHUNKS_PER_BLOCK):
        labels = [np.frombuffer(chunk.labels) for chunk in block_chunks]
        bins = [
            np.frombuffer(chunk.bins, np.uint8).reshape(-1, len(chunk_labels))
            for chunk, chunk_labels in zip(block_chunks, labels)
        ]
        yield from map(_compress_feature, np.hstack(bins))
        yield np.hstack(
            [np.frombuffer(chunk.hashes, np.uint32) for chunk in block_chunks]
        )
        yield np.hstack(labels)


def _deserialize_blocks(records: Iterable, n_features: int) -> Iterator[Block]:
    return (
        (features, hashes, residuals)
        for *features, hashes, residuals in batched(records, n_features + 2)
    )


def _compress_feature(bins: np.ndarray) -> Feature:
    """Use a sparse encoding if most rows fall in one bin.

    Indicator and rainfall features are mostly zero, so only their nonzero rows need to be stored and summed.
    """
    counts = np.bincount(bins)
    mode_bin = int(counts.argmax())
    if counts[mode_bin] < _LEAST_USUAL_SHARE * len(bins):
        return bins, None, mode_bin
    row_indices = np.flatnonzero(bins != mode_bin)
    return bins[row_indices], row_indices.astype(np.uint32), mode_bin


def _make_column_getter(features: Sequence[Feature], n_rows: int) -> Columns:
    @cache
    def get_column(feature: int) -> np.ndarray:
        bins, row_indices, mode_bin = features[feature]
        if row_indices is None:
            return bins
        dense_bins = np.full(n_rows, mode_bin, np.uint8)
        dense_bins.put(row_indices, bins)
        return dense_bins

    return get_column


def _update_residuals(
    residuals: np.ndarray, columns: Columns, steps: Sequence[Step]
) -> np.ndarray:
    residuals = residuals.copy()
    for splits, leaf_values in steps:
        leaves = _assign_leaves(columns, splits)
        for row_slice in _iter_row_slices(len(leaves)):
            residuals[row_slice] -= leaf_values.take(leaves[row_slice])
    return residuals


def _assign_leaves(columns: Columns, splits: Splits, node: int = 0) -> np.ndarray:
    """Return each row's leaf index, numbered from the left. Vectorized byte arithmetic is faster than per-row lookups."""
    if not splits:
        return np.zeros_like(columns(0))
    feature, threshold = splits[node]
    leaf = (columns(feature) > threshold).view(np.uint8)
    child = 2 * node + 1
    if child >= len(splits):
        leaf += child - len(splits)
        return leaf
    left = _assign_leaves(columns, splits, child)
    right = _assign_leaves(columns, splits, child + 1)
    right -= left
    leaf *= right
    leaf += left
    return leaf


def _compute_block_histograms(
    block: Block,
    steps: Sequence[Step],
    pending_trees: Sequence[PendingTree],
    subsample: float,
    n_bins: Sequence[int],
) -> np.ndarray:
    """Return one histogram row per leaf, with the bins of all features concatenated.

    Joint histograms are accumulated for groups of trees, then marginalized to each tree.
    """
    features, hashes, residuals = block
    columns = _make_column_getter(features, len(hashes))
    hash_threshold = int(subsample * (2**32 - 1))
    weights = _update_residuals(residuals, columns, steps) + 1j
    # Slot 0 holds the rows outside a tree's subsample. The remaining slots are its current leaves.
    slot_counts = [len(splits) + 2 for splits, _ in pending_trees]
    groups = _group_trees(slot_counts, min(len(hashes) // 3, 2**16) // max(n_bins))
    joint_sizes = [math.prod(slot_counts[tree] for tree in group) for group in groups]
    joint_slots = np.zeros((len(groups), len(hashes)), np.uint16)
    for group_slots, group in zip(joint_slots, groups):
        for tree in group:
            splits, hash_multiplier = pending_trees[tree]
            group_slots *= slot_counts[tree]
            group_slots += (_assign_leaves(columns, splits) + 1) * (
                hashes * np.uint32(hash_multiplier) <= hash_threshold
            )
    tree_histograms = [
        np.empty((n_slots, sum(n_bins)), complex) for n_slots in slot_counts
    ]
    for end, bin_count, histograms in zip(
        np.cumsum(n_bins),
        n_bins,
        _iter_feature_histograms(features, n_bins, joint_slots, joint_sizes, weights),
    ):
        for histogram, group in zip(histograms, groups):
            for tree in group:
                histogram = histogram.reshape(slot_counts[tree], -1, bin_count)
                tree_histograms[tree][:, end - bin_count : end], histogram = (
                    histogram.sum(axis=1),
                    histogram.sum(axis=0),
                )
    return np.concatenate([tree_histogram[1:] for tree_histogram in tree_histograms])


def _iter_feature_histograms(
    features: Sequence[Feature],
    n_bins: Sequence[int],
    joint_slots: np.ndarray,
    joint_sizes: Sequence[int],
    weights: np.ndarray,
) -> Iterator[list[np.ndarray]]:
    """For each feature, yield one histogram of weights by slot and bin per tree group.

    A sparse feature's most frequent bin is computed by subtracting the other bins from the slot total.
    """
    get_slot_offsets = cache(lambda bin_count: joint_slots * bin_count)
    totals = _accumulate_histograms(
        joint_slots, joint_sizes, np.zeros(len(weights), np.uint8), 1, weights
    )
    for (bins, row_indices, mode_bin), bin_count in zip(features, n_bins):
        if row_indices is None:
            yield _accumulate_histograms(
                get_slot_offsets(bin_count), joint_sizes, bins, bin_count, weights
            )
            continue
        row_indices = row_indices.astype(np.intp)
        histograms = _accumulate_histograms(
            joint_slots.take(row_indices, axis=1) * bin_count,
            joint_sizes,
            bins,
            bin_count,
            weights.take(row_indices),
        )
        for histogram, total in zip(histograms, totals):
            remainder = total[:, 0] - histogram.sum(axis=1)
            histogram[:, mode_bin] = remainder * (remainder.imag > 0)
        yield histograms


def _accumulate_histograms(
    slot_offsets: np.ndarray,
    joint_sizes: Sequence[int],
    bins: np.ndarray,
    bin_count: int,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Build a histogram per group with ``bin_count`` bins per slot. ``slot_offsets`` gives the start of each row's slot."""
    histograms = [np.zeros(size * bin_count, complex) for size in joint_sizes]
    flat_indices = np.empty(min(len(bins), _ROWS_PER_SWEEP), np.intp)
    for row_slice in _iter_row_slices(len(bins)):
        bin_offsets = bins[row_slice].astype(np.uint16)
        for histogram, group_offsets in zip(histograms, slot_offsets):
            np.add.at(
                histogram,
                np.add(
                    group_offsets[row_slice],
                    bin_offsets,
                    out=flat_indices[: len(bin_offsets)],
                ),
                weights[row_slice],
            )
    return [histogram.reshape(-1, bin_count) for histogram in histograms]


def _iter_row_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_SWEEP)
        for start in range(0, n_rows, _ROWS_PER_SWEEP)
    )


def _group_trees(slot_counts: Sequence[int], max_slots: int) -> list[list[int]]:
    """Greedily pack trees into few groups of at most ``max_slots`` joint slots, falling back to one tree per group."""
    for n_groups in range(1, len(slot_counts) + 1):
        groups = [[] for _ in range(n_groups)]
        joint_sizes = [1] * n_groups
        for tree in sorted(
            range(len(slot_counts)), key=lambda tree: -slot_counts[tree]
        ):
            smallest = joint_sizes.index(min(joint_sizes))
            groups[smallest].append(tree)
            joint_sizes[smallest] *= slot_counts[tree]
        if max(joint_sizes) <= max_slots:
            break
    return groups
