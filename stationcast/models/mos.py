"""Model output statistics (MOS): a small linear correction per station and provider.

Per-group covariances come from Spark aggregates, and the normal equations are solved with column
expressions, so millions of regressions need one shuffle and no Python UDFs.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.calendar import seasonal_encoding
from stationcast.operators.splits import chronological_holdout
from stationcast.variables import FORECAST_KEY

# A feature is collinear if earlier features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def mos_regression(highs_df: DataFrame, min_train_rows: int = 20) -> DataFrame:
    """Correct the latest 20% of each group's forecast highs with a regression on forecast and season."""
    group_cols = ("station_id", "provider")
    is_train = F.col("split") == "train"
    examples_df = (
        chronological_holdout(
            highs_df.filter("actual IS NOT NULL"), group_cols, "target_day"
        )
        .withColumns(seasonal_encoding("target_day"))
        .withColumn(
            "train_rows", F.count_if(is_train).over(Window.partitionBy(*group_cols))
        )
        .filter(F.col("train_rows") >= min_train_rows)
    )
    residuals_df = with_residual(
        examples_df, group_cols, ("forecast", "sin_doy", "cos_doy"), "actual", is_train
    )
    return residuals_df.filter(~is_train).selectExpr(
        *FORECAST_KEY,
        "train_rows",
        "forecast",
        "actual",
        "actual - residual AS corrected",
    )


def with_residual(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    label_col: str,
    is_train: Column,
) -> DataFrame:
    """Add each row's ``residual`` from a per-group least-squares fit on the rows matching ``is_train``.

    All columns are centred, then each feature in turn is regressed out of the columns after it,
    which reduces the label to its residual. Collinear features are skipped. Each group must be of
    bounded size, such as one row per day.
    """
    group_window = Window.partitionBy(*group_cols)
    col_names = [*features, label_col]
    train_cols = [F.when(is_train, F.col(name)) for name in col_names]
    indices = range(len(col_names))
    pairs = list(combinations_with_replacement(indices, 2))
    state_df = df.withColumns(
        {
            **{
                f"_x{i}": F.col(col_names[i]) - F.avg(train_cols[i]).over(group_window)
                for i in indices
            },
            **{
                f"_c{i}_{j}": F.covar_pop(train_cols[i], train_cols[j]).over(
                    group_window
                )
                for i, j in pairs
            },
        }
    ).withColumns(
        {f"_floor{i}": F.col(f"_c{i}_{i}") * _COLLINEARITY_TOLERANCE for i in indices}
    )
    for k in range(len(features)):
        slopes = {
            j: f"if(_c{k}_{k} > _floor{k}, _c{k}_{j} / _c{k}_{k}, 0)"
            for j in indices[k + 1 :]
        }
        state_df = state_df.withColumns(
            {
                **{f"_x{j}": F.expr(f"_x{j} - {slopes[j]} * _x{k}") for j in slopes},
                **{
                    f"_c{i}_{j}": F.expr(f"_c{i}_{j} - {slopes[j]} * _c{k}_{i}")
                    for i, j in pairs
                    if i > k
                },
            }
        )
    return state_df.select(*df.columns, F.col(f"_x{len(features)}").alias("residual"))
