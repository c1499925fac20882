"""Distributed training of gradient-boosted regression trees with squared loss, persisted in MLlib format."""

import json
import math
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.models.leaves import Leaf
from stationcast.models.scoring import MAX_DEPTH, Forest
from stationcast.models.staggered import fit_staggered, max_concurrent_trees
from stationcast.models.stored_trees import StoredTrees
from stationcast.operators.splits import DEFAULT_SEED
from stationcast.sources import filesystem
from stationcast.sources.lineage import content_digest
from stationcast.sources.reports import read_names, write_names
from stationcast.sources.workspace import scratch_block, scratch_path, get_shared_folder

# MLlib runs one job per level of each tree. Below this many values, task launch overhead exceeds run time.
_VALUES_PER_TASK = 2**20
# With fewer trees, scoring in MLlib is faster than transferring the rows to Python.
_LEAST_TREES_FOR_BATCHES = 100

_recent_fits: deque[tuple[tuple, GBTRegressionModel]] = deque(maxlen=16)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a gradient-boosted model.

    ``subsample`` is the fraction of rows sampled per tree. ``colsample_bytree`` is the fraction of
    features, resampled at each node. L2 regularization is not exposed because MLlib does not support it.
    """

    n_estimators: int = 800
    max_depth: int = 6
    learning_rate: float = 0.03
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    seed: int = DEFAULT_SEED
    max_bins: int = 64

    def with_trees(self, n_trees: int) -> "BoostingSettings":
        """Return a copy with ``n_estimators`` set to ``n_trees``."""
        return replace(self, n_estimators=n_trees)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble with its ordered feature names, ``target`` and forecast ``horizon``."""

    trees: GBTRegressionModel
    features: tuple[str, ...]
    target: str
    horizon: int
    settings: BoostingSettings

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        settings: BoostingSettings,
        target: str | None = None,
        horizon: int = 1,
    ) -> "BoostedModel":
        """Fit on all of ``df`` without early stopping. ``target`` names the variable that ``label`` represents.

        Scoring and diagnostics often need the same model, so recent fits are cached and reused,
        keyed by Spark application ID, training data digest and settings.
        """
        # Long fits write checkpoints to this folder to truncate their lineage.
        get_shared_folder(df.sparkSession)
        vectors = to_labelled_vectors(df, features, label)
        cache_key = (
            df.sparkSession.sparkContext.applicationId,
            content_digest(vectors),
            settings,
        )
        trees = dict(_recent_fits.copy()).get(cache_key)
        if trees is None:
            trees = _fit_trees(vectors, len(features), settings)
            _recent_fits.append((cache_key, trees))
        return cls(trees, tuple(features), target or label, horizon, settings)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features_path: str | None = None
    ) -> "BoostedModel":
        """Load a saved model. ``features_path`` overrides the default location of the feature list."""
        features = read_names(spark, features_path or f"{folder}/features.txt")
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
        trees = StoredTrees.at(spark, f"{folder}/trees")
        if trees.numFeatures != len(features):
            raise ValueError(
                f"The model takes {trees.numFeatures} features, not {len(features)}"
            )
        return cls(
            trees,
            tuple(features),
            metadata["target"],
            metadata["horizon"],
            BoostingSettings(**metadata["settings"]),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store ``trees``, ``features.txt`` and ``model.json`` in a folder, replacing an earlier model."""
        self.trees.write().session(spark).overwrite().save(f"{folder}/trees")
        write_names(spark, f"{folder}/features.txt", self.features)
        metadata = {
            "target": self.target,
            "horizon": self.horizon,
            "settings": asdict(self.settings),
        }
        filesystem.write_text(
            spark, f"{folder}/model.json", json.dumps(metadata, indent=2)
        )

    def expecting(
        self, target: str | None = None, horizon: int | None = None
    ) -> "BoostedModel":
        """Return this model, raising ``ValueError`` if it does not match the given target or horizon."""
        if target not in (None, self.target) or horizon not in (None, self.horizon):
            raise ValueError(
                f"The model forecasts {self.target} at horizon {self.horizon},"
                f" not {target or self.target} at horizon {horizon or self.horizon}"
            )
        return self

    @property
    def n_trees(self) -> int:
        """The number of trees in the model."""
        return self.trees.getNumTrees

    @property
    def version(self) -> str:
        """A unique identifier for this fit, preserved across save and load."""
        return self.trees.uid

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the model's prediction for each row as ``output_col``."""
        vectors = with_vectors(df, self.features)
        if self._forest is None:
            scored = self.trees.transform(
                vectors, {self.trees.predictionCol: output_col}
            )
        elif output_col in vectors.columns:
            raise ValueError(f"The rows have a column {output_col} already")
        else:
            scored = vectors.withColumn(output_col, self._forest.forecast("features"))
        return scored if "features" in df.columns else scored.drop("features")

    def loss_by_tree(self, df: DataFrame, label: str, loss: str) -> list[float]:
        """Return the mean ``absolute`` or ``squared`` error after each boosting iteration."""
        vectors = to_labelled_vectors(df, self.features, label)
        if self._forest is None:
            return list(self.trees.evaluateEachIteration(vectors, loss))
        return self._forest.loss_by_tree(vectors, loss)

    def error_reductions(self, spark: SparkSession) -> dict[str, float]:
        """Return the total reduction in squared training error from splits on each feature.

        MLlib's feature importances ignore shrinkage. A residual that is refitted over many small
        steps, such as noise, would then outweigh the signal that the model learned.
        """
        splits = self._nodes(spark).filter("leftChild >= 0")
        # The first tree fits the label at full weight. Later trees fit twice the residual, scaled by the step size.
        step_size = self.settings.learning_rate / 2
        error_reduction = F.expr("gain * impurityStats[0]") * F.when(
            F.col("treeID") == 0, 1.0
        ).otherwise(step_size - step_size**2)
        totals = dict(
            splits.groupBy("split.featureIndex").agg(F.sum(error_reduction)).collect()
        )
        return {
            name: totals.get(feature_index, 0.0)
            for feature_index, name in enumerate(self.features)
        }

    def leaves(self, spark: SparkSession) -> list[Leaf]:
        """Return the leaves of all trees. A row's prediction is the sum of the leaves whose conditions it meets."""
        nodes = self._nodes(spark).selectExpr(
            *(
                "treeID",
                "id",
                "prediction",
                "leftChild",
                "rightChild",
                "split.featureIndex",
            ),
            "get(split.leftCategoriesOrThreshold, 0)",
        )
        weights = self.trees.treeWeights
        paths = {}
        leaves = []
        # A node's ID is smaller than its children's, so sorting visits parents first.
        for tree, node, value, left, right, feature_index, threshold in sorted(
            nodes.collect()
        ):
            path = paths.pop((tree, node), ())
            if left < 0:
                leaves.append((weights[tree] * value, path))
            else:
                paths[tree, left] = (*path, (feature_index, threshold, True))
                paths[tree, right] = (*path, (feature_index, threshold, False))
        return leaves

    @cached_property
    def _forest(self) -> Forest | None:
        """The trees as arrays for vectorized batch scoring, or ``None`` if they are too few or too deep."""
        if (
            self.n_trees < _LEAST_TREES_FOR_BATCHES
            or self.settings.max_depth > MAX_DEPTH
        ):
            return None
        spark = SparkSession.active()
        with scratch_block(spark):
            return Forest.of(
                self._nodes(spark), self.trees.treeWeights, len(self.features)
            )

    def _nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree node. MLlib only exposes node data to Python through a saved model."""
        path = scratch_path(spark, "trees")
        self.trees.write().session(spark).save(path)
        return spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")


def _fit_trees(
    vectors: DataFrame, n_features: int, settings: BoostingSettings
) -> GBTRegressionModel:
    """Fit trees concurrently in shared Spark jobs if the settings allow it, otherwise sequentially with MLlib."""
    if (
        max_concurrent_trees(
            settings.max_depth, settings.learning_rate, settings.max_bins
        )
        > 1
    ):
        return fit_staggered(vectors, **asdict(settings))
    estimator = GBTRegressor(
        lossType="squared",
        maxIter=settings.n_estimators,
        maxDepth=settings.max_depth,
        # MLlib's trees fit twice the residual, so halve the step size to match the conventional learning rate.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=str(float(settings.colsample_bytree)),
        seed=settings.seed,
        maxBins=settings.max_bins,
    )
    n_partitions = max(math.ceil(vectors.count() * n_features / _VALUES_PER_TASK), 1)
    return estimator.fit(vectors.coalesce(n_partitions))


def with_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add MLlib's ``features`` vector column unless it already exists."""
    if "features" in df.columns:
        return df
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def to_labelled_vectors(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return the ``features`` and ``label`` columns that MLlib expects for training."""
    return with_vectors(df, features).select(
        "features", F.col(label).cast("double").alias("label")
    )
