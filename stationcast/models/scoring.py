"""Vectorised batch prediction and loss evaluation for large tree ensembles.

MLlib traverses all trees one row at a time, and hundreds of trees do not fit in the CPU cache.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.tasks import register_module_by_value

register_module_by_value(__name__)

# Leaf indices must fit in one byte.
MAX_DEPTH = 8

_LOSSES = {"absolute": np.abs, "squared": np.square}


@dataclass(frozen=True)
class Forest:
    """A tree ensemble padded to a uniform depth and stored as arrays with one row per tree.

    At node i, ``features`` holds the split feature and ``cuts`` an index into that feature's ``thresholds``. Rows
    above the threshold go to node 2i + 2 and the rest to node 2i + 1. ``values`` holds the weighted leaf predictions.
    """

    thresholds: list[np.ndarray]
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, nodes_df: DataFrame, tree_weights: Sequence[float], n_features: int
    ) -> "Forest":
        """Build a forest from a saved MLlib model's node table and tree weights."""
        table = nodes_df.selectExpr(
            *(
                "treeID",
                "id",
                "prediction",
                "leftChild",
                "rightChild",
                "split.featureIndex",
            ),
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        ).toArrow()
        sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, ids, predictions, left, right, feature, threshold = (
            column.to_numpy() for column in sorted_table.columns
        )
        thresholds = []
        node_cuts = np.zeros(len(ids), int)
        for i in range(n_features):
            unique_thresholds, node_cuts[feature == i] = np.unique(
                threshold[feature == i], return_inverse=True
            )
            thresholds.append(unique_thresholds)
        # Pad shallow leaves by pointing both children at the leaf itself, so its split has no effect.
        children = np.column_stack(
            [
                np.arange(len(ids)) + (child - ids) * (child >= 0)
                for child in (left, right)
            ]
        )
        levels = [np.flatnonzero(ids == 0)[:, None]]
        while len(levels) == 1 or (left[levels[-1]] >= 0).any():
            levels.append(children[levels[-1]].reshape(len(tree_weights), -1))
        internal_nodes = np.hstack(levels[:-1])
        cuts = node_cuts[internal_nodes].astype(
            np.min_scalar_type(max(map(len, thresholds)))
        )
        return cls(
            thresholds,
            feature[internal_nodes],
            cuts,
            predictions[levels[-1]] * np.array(tree_weights)[:, None],
        )

    def forecast(self, features_col: str) -> Column:
        """Return the prediction for a column of feature vectors."""

        def predict_batch(vectors: pa.Array) -> pa.Array:
            *_, final_predictions = self._forecasts(vectors)
            return pa.array(final_predictions)

        return F.arrow_udf(predict_batch, "double")(vector_to_array(features_col))

    def loss_by_tree(self, vectors_df: DataFrame, loss: str) -> list[float]:
        """Return the mean ``absolute`` or ``squared`` error on ``features`` and ``label`` after each tree."""
        if loss not in _LOSSES:
            raise ValueError(f"The loss must be one of {list(_LOSSES)}, not {loss!r}")

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, n_rows = np.zeros(len(self.values)), 0
            for batch in batches:
                labels = batch["label"].to_numpy()
                totals += [
                    _LOSSES[loss](preds - labels).sum()
                    for preds in self._forecasts(batch["features"])
                ]
                n_rows += batch.num_rows
            yield pa.record_batch(
                {
                    "tree": np.arange(len(totals)),
                    "total": totals,
                    "n": np.full(len(totals), n_rows),
                }
            )

        arrays_df = vectors_df.select(
            vector_to_array("features").alias("features"), "label"
        )
        partial_sums_df = arrays_df.mapInArrow(
            sum_losses, "tree bigint, total double, n bigint"
        ).filter("n > 0")
        mean_losses = sorted(
            partial_sums_df.groupBy("tree").agg(F.sum("total") / F.sum("n")).collect()
        )
        if not mean_losses:
            raise ValueError("There are no rows to score")
        return [mean for _, mean in mean_losses]

    def _forecasts(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each tree. The same array is updated in place between yields."""
        columns = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(self.thresholds)).T
        )
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self.thresholds, columns)],
            self.cuts.dtype,
        )
        predictions = np.zeros(len(vectors))
        left_leaves = np.arange(0, self.values.shape[1], 2).astype(np.uint8)[:, None]
        for features, cuts, leaf_values in zip(self.features, self.cuts, self.values):
            goes_right = (bins[features] > cuts[:, None]).view(np.uint8)
            # Propagate leaf indices bottom-up: each node takes the leaf index of its selected child.
            leaves = goes_right[-len(left_leaves) :]
            leaves += left_leaves
            while width := len(leaves) // 2:
                left = leaves[::2]
                right = leaves[1::2]
                leaves = goes_right[width - 1 : 2 * width - 1]
                leaves *= right - left
                leaves += left
            predictions += leaf_values.take(leaves[0])
            yield predictions
