"""Diagnostics for the next-day models: validation curves, feature importance and partial dependence."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.models.boosting import BoostedModel
from stationcast.models.leaves import compute_partial_dependence
from stationcast.models.next_day import EXTREMES, Holdout, NextDayModels
from stationcast.operators.quantiles import exact_percentiles, count_values
from stationcast.sources.tables import create_small_dataframe
from stationcast.tasks import run_concurrently, repartition_if_small


def validation_curve(
    model: BoostedModel, holdout: Holdout, label_col: str
) -> DataFrame:
    """Return the training and validation RMSE after each boosting round, to detect overfitting."""
    train_losses, val_losses, (train_rows, label_std), val_rows = run_concurrently(
        lambda: model.loss_by_tree(holdout.train, label_col, "squared"),
        lambda: model.loss_by_tree(holdout.val, label_col, "squared"),
        lambda: holdout.train.agg(F.count("*"), F.stddev_pop(label_col)).first(),
        holdout.val.count,
    )
    n_trees = model.n_trees
    points = [
        (
            iteration,
            n_trees,
            train_rows,
            val_rows,
            label_std,
            math.sqrt(train_mse),
            math.sqrt(val_mse),
        )
        for iteration, (train_mse, val_mse) in enumerate(
            zip(train_losses, val_losses), start=1
        )
    ]
    schema = """
        round int, n_trees int, train_rows bigint, val_rows bigint, label_std double,
        train_rmse double, val_rmse double"""
    return create_small_dataframe(holdout.train.sparkSession, points, schema)


def feature_importance(
    spark: SparkSession, models: NextDayModels, train_rows: int
) -> DataFrame:
    """Rank each model's features by their share of the total squared-error reduction."""
    importances = []
    for target in EXTREMES:
        gains = getattr(models, target).error_reductions(spark)
        total_gain = sum(gains.values()) or 1.0
        importances += [
            (target, name, pos, gains[name] / total_gain)
            for pos, name in enumerate(gains, start=1)
        ]
    rank_window = Window.partitionBy("target").orderBy(F.desc("importance"), "position")
    schema = "target string, feature string, position int, importance double"
    return create_small_dataframe(spark, importances, schema).withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "train_rows": F.lit(train_rows).cast("long"),
            "n_trees": F.lit(models.tmax.n_trees),
        }
    )


def feature_percentiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (10, 30, 50, 70, 90),
) -> list[tuple[str, int, float]]:
    """Return exact ``(feature, percentile, value)`` grid points for partial dependence."""
    long_df = repartition_if_small(df.select(*features)).unpivot(
        [], list(features), "feature", "value"
    )
    percentiles_df = exact_percentiles(
        count_values(long_df, ["feature"], "value"), ["feature"], percentiles
    )
    return sorted(
        map(tuple, percentiles_df.select("feature", "percentile", "value").collect())
    )


def partial_dependence(
    model: BoostedModel, df: DataFrame, grid_points: Sequence[tuple[str, int, float]]
) -> DataFrame:
    """Return the mean prediction over all rows with one feature fixed at each grid point.

    A single pass over the data covers any number of grid points, without rescoring rows for each.
    """
    spark, n_trees = df.sparkSession, model.n_trees
    indexed_points = [
        (model.features.index(feature), value) for feature, _, value in grid_points
    ]
    features_df = repartition_if_small(df.select(*model.features))
    means, n_rows = compute_partial_dependence(
        features_df, model.leaves(spark), indexed_points
    )
    return create_small_dataframe(
        spark,
        [(*point, mean, n_rows, n_trees) for point, mean in zip(grid_points, means)],
        """feature string, percentile int, grid_value double, mean_prediction double,
        train_rows bigint, n_trees int""",
    )
