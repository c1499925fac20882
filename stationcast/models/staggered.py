"""Pipelined gradient boosting with one Spark job per tree, instead of MLlib's one job per tree level.

Trees start one job apart, and each job aggregates the residuals of all rows for the next level of every
unfinished tree. A tree's final splits and leaf values therefore fit the residuals of all earlier trees.
Its upper splits use residuals that are a few trees stale, which is acceptable at a low learning rate.
"""

import json
import math
import uuid
from collections import deque
from collections.abc import Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.binned_rows import BinnedRows, Splits
from stationcast.models.stored_trees import StoredTrees
from stationcast.sources import filesystem
from stationcast.sources.workspace import scratch_block, scratch_path

# Upper bound on the summed learning rates of earlier trees that are unfinished when a split is chosen.
_MAX_PENDING_LEARNING_RATE = 0.25
# Leaf and bin indices must fit in one byte.
_MOST_DEPTH, _MOST_BINS = 8, 256
# As in MLlib, bin edges are computed from a sample, then all rows are binned and used for training.
_BIN_EDGE_SAMPLE_ROWS = 20_000
# Relative differences between left and right child means below this are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-6


def max_concurrent_trees(max_depth: int, learning_rate: float, max_bins: int) -> int:
    """Return how many trees can be grown concurrently. A result of 1 means pipelining saves no jobs."""
    if not (
        0 < max_depth <= _MOST_DEPTH
        and 1 < max_bins <= _MOST_BINS
        and learning_rate > 0
    ):
        return 1
    return min(1 + int(_MAX_PENDING_LEARNING_RATE / learning_rate), max_depth)


def fit_staggered(
    vectors_df: DataFrame,
    *,
    n_estimators: int,
    max_depth: int,
    learning_rate: float,
    subsample: float,
    colsample_bytree: float,
    seed: int,
    max_bins: int,
) -> GBTRegressionModel:
    """Fit squared-loss boosted trees to ``label`` and ``features``. As in MLlib, the first tree has weight 1."""
    if not (n_estimators > 0 and 0 < subsample <= 1 and 0 < colsample_bytree <= 1):
        raise ValueError(
            "A model needs at least one tree, and shares of rows and features above 0 and at most 1"
        )
    df = vectors_df.select(
        vector_to_array("features").alias("features"),
        "label",
        F.pmod(F.xxhash64("features", "label"), F.lit(2**32)).alias("hash"),
    )
    n_rows, n_distinct, label_mean = df.agg(
        F.count("*"), F.approx_count_distinct("hash"), F.avg("label")
    ).first()
    if label_mean is None:
        raise ValueError("There are no labelled rows to fit")
    edges = _compute_bin_edges(
        df.filter(F.col("hash") < 2**32 * _BIN_EDGE_SAMPLE_ROWS / n_distinct), max_bins
    )
    max_concurrent = max_concurrent_trees(max_depth, learning_rate, max_bins)
    finished, pending = [], deque()
    with closing(
        BinnedRows(df.withColumn("label", F.col("label") - label_mean), n_rows, edges)
    ) as binned:
        while len(finished) < n_estimators:
            n_started = len(finished) + len(pending)
            if n_started < n_estimators and len(pending) < (
                max_concurrent if finished else 1
            ):
                pending.append(_Tree(np.random.default_rng([seed % 2**64, n_started])))
            for tree, histograms in zip(
                pending,
                binned.sums([(tree.splits, tree.draw) for tree in pending], subsample),
            ):
                tree.deepen(histograms, colsample_bytree)
            if len(pending[0].leaves) == 2**max_depth:
                tree = pending.popleft()
                binned.subtract(
                    (
                        tree.splits,
                        _mean_residuals(tree.leaves)
                        * (learning_rate if finished else 1.0),
                    )
                )
                finished.append(tree)
    return _to_mllib_model(
        vectors_df.sparkSession, finished, edges, label_mean, learning_rate
    )


class _Tree:
    """A tree being trained. ``leaves`` holds each leaf's residual sum (real part) and row count (imaginary part)."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.random = rng
        self.draw = int(rng.integers(2**32)) | 1
        self.splits: Splits = []
        self.leaves = np.zeros(1, complex)

    def deepen(self, histograms: np.ndarray, feature_fraction: float) -> None:
        """Split each leaf to maximise the squared-error reduction over its randomly sampled features."""
        n_nodes, n_features, n_bins = histograms.shape
        left = histograms.cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_means = _mean_residuals(left)
        mean_diff = left_means - _mean_residuals(right)
        gains = (
            left.imag
            * right.imag
            * mean_diff**2
            * (np.abs(mean_diff) > _ROUNDING_TOLERANCE * np.abs(left_means))
        )
        feature_ranks = self.random.permuted(
            np.tile(np.arange(n_features), (n_nodes, 1)), axis=1
        )
        gains[feature_ranks >= math.ceil(feature_fraction * n_features)] = 0
        nodes = np.arange(n_nodes)
        features, cuts = np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), n_bins)
        # If no split has a positive gain, send all of the node's rows to its left child.
        cuts[gains[nodes, features, cuts] == 0] = n_bins - 1
        self.splits += zip(features.tolist(), cuts.tolist())
        self.leaves = np.column_stack(
            [left[nodes, features, cuts], right[nodes, features, cuts]]
        ).ravel()

    def nodes(
        self, edges: Sequence[np.ndarray], scale: float, offset: float
    ) -> list[dict]:
        """Return the non-empty nodes in pre-order, as if fitted to ``scale * residual + offset``."""
        levels = [
            self.leaves.reshape(2**level, -1).sum(axis=1)
            for level in range(len(self.leaves).bit_length())
        ]
        totals = np.concatenate(levels)
        counts = totals.imag.tolist()
        means = (scale * _mean_residuals(totals) + offset).tolist()
        node_rows = []

        def visit(node: int) -> int:
            left = 2 * node + 1
            right = 2 * node + 2
            is_leaf = node >= len(self.splits)
            if not is_leaf and not counts[right]:
                return visit(left)
            row = {"id": len(node_rows), "mean": means[node], "n": counts[node]}
            node_rows.append(row)
            if is_leaf:
                row.update(gain=-1.0, low=-1, high=-1, feature=-1, edge=[])
            else:
                feature, cut = self.splits[node]
                gain = (
                    counts[left]
                    * counts[right]
                    * ((means[left] - means[right]) / counts[node]) ** 2
                )
                row.update(
                    gain=gain,
                    low=visit(left),
                    high=visit(right),
                    feature=feature,
                    edge=[edges[feature][cut]],
                )
            return row["id"]

        visit(0)
        return node_rows


def _mean_residuals(residual_stats: np.ndarray) -> np.ndarray:
    return residual_stats.real / np.maximum(residual_stats.imag, 1)


def _compute_bin_edges(sample_df: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Compute roughly equal-frequency bin edges per feature, at midpoints between adjacent values."""
    vectors = (
        sample_df.select("features", "label")
        .distinct()
        .toArrow()["features"]
        .combine_chunks()
    )
    edges = []
    for column in vectors.flatten().to_numpy().reshape(len(vectors), -1).T:
        values, counts = np.unique(column, return_counts=True)
        edge_indices = np.arange(len(values) - 1)
        if len(values) > max_bins:
            # Size each bin from the remaining rows, so a frequent value occupies only one bin.
            midranks = counts.cumsum() - counts / 2
            edge_indices = []
            start = 0
            for remaining_bins in range(max_bins, 1, -1):
                n_binned = midranks[start] - counts[start] / 2
                end = np.searchsorted(
                    midranks, n_binned + (len(column) - n_binned) / remaining_bins
                )
                start = min(max(end, start + 1), len(values) - remaining_bins + 1)
                edge_indices.append(start - 1)
        edges.append((values[:-1] / 2 + values[1:] / 2)[edge_indices])
    return edges


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[_Tree],
    edges: Sequence[np.ndarray],
    label_mean: float,
    learning_rate: float,
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model for scoring and persistence. MLlib only accepts them as a saved model."""

    def build_metadata(name: str, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": f"{name}_{uuid.uuid4().hex[-12:]}",
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            {**header, "timestamp": 0, "sparkVersion": spark.version, **params, **extra}
        )

    # MLlib's first tree fits the label, and the others fit twice the residual at half the learning rate.
    tree_weights = [1.0] + [learning_rate / 2] * (len(trees) - 1)
    nodes = [
        {"treeID": tree_id} | node
        for tree_id, tree in enumerate(trees)
        for node in (
            tree.nodes(edges, 2.0, 0.0)
            if tree_id
            else tree.nodes(edges, 1.0, label_mean)
        )
    ]
    trees_metadata = {
        "treeID": range(len(trees)),
        "metadata": [build_metadata("DecisionTreeRegressionModel") for _ in trees],
        "weights": tree_weights,
    }
    schema = """
        treeID int, id int, mean double, n double, gain double, low int, high int, feature int, edge array<double>"""
    # Sums of squares are not tracked, so node impurity (variance) is written as NaN.
    node_data = """struct(
        id, mean AS prediction, double('NaN') AS impurity, array(n, n * mean, double('NaN')) AS impurityStats,
        bigint(n) AS rawCount, gain, low AS leftChild, high AS rightChild,
        struct(feature AS featureIndex, edge AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
    ) AS nodeData"""
    tables = {
        "data": spark.createDataFrame(pa.Table.from_pylist(nodes), schema).selectExpr(
            "treeID", node_data
        ),
        "treesMetadata": spark.createDataFrame(
            pa.table(trees_metadata), "treeID int, metadata string, weights double"
        ),
    }
    with scratch_block(spark):
        path = scratch_path(spark, "trees")
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")
        model_metadata = build_metadata(
            "GBTRegressionModel", numFeatures=len(edges), numTrees=len(trees)
        )
        filesystem.write_text(spark, f"{path}/metadata/part-00000", model_metadata)
        return StoredTrees.at(spark, path)
