"""Walk-forward evaluation of the hub return model and backtesting of its trading strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.statistics import error_metrics
from stationcast.models.boosting import BoostingSettings
from stationcast.models.returns import (
    RETURN_SETTINGS,
    predict_by_block,
    predict_by_quarter,
)
from stationcast.operators.hubs import (
    PositionRule,
    strategy_report,
    with_strategy_returns,
)
from stationcast.operators.splits import DEFAULT_FOLDS
from stationcast.sources.exports import write_parquet
from stationcast.sources.reports import write_predictions_with_report


def evaluate_return_model(
    features_df: DataFrame,
    output_dir: str,
    n_blocks: int = DEFAULT_FOLDS,
    settings: BoostingSettings = RETURN_SETTINGS,
) -> DataFrame:
    """Write walk-forward ``predictions``, and report error metrics and directional accuracy per block.

    The last block is flagged as the holdout. Tune hyperparameters on the other blocks only.
    """
    metrics = [
        (F.col("block") == n_blocks).alias("holdout"),
        *error_metrics(F.expr("prediction - label")),
        F.expr("avg(int(direction_hit)) AS directional_accuracy"),
    ]
    predictions_df = predict_by_block(features_df, n_blocks, settings)
    return write_predictions_with_report(predictions_df, output_dir, ["block"], metrics)


def backtest_strategy(
    features_df: DataFrame,
    output_dir: str,
    rule: PositionRule = PositionRule(),
    settings: BoostingSettings = RETURN_SETTINGS,
) -> DataFrame:
    """Backtest the strategy with quarterly retraining, and write daily ``returns`` and a per-hub ``report``."""
    predictions_df = predict_by_quarter(features_df, settings)
    returns_df = write_parquet(
        with_strategy_returns(predictions_df, rule), f"{output_dir}/returns"
    )
    write_parquet(strategy_report(returns_df), f"{output_dir}/report")
    return returns_df
