"""A model of each hub's next return, pooled across hubs and scored only by walk-forward validation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.calendar import season_number
from stationcast.models.boosting import BoostedModel, BoostingSettings, with_vectors
from stationcast.operators import splits
from stationcast.operators.hubs import HUB_DAY_KEY, WEATHER_SIGNALS
from stationcast.sources.workspace import materialize
from stationcast.tasks import map_concurrently

# Returns are mostly noise, so use only a few shallow trees to limit overfitting.
RETURN_SETTINGS = BoostingSettings(
    n_estimators=4, max_depth=2, learning_rate=0.3, max_bins=32
)

_NULLABLE_INPUTS = (*WEATHER_SIGNALS, "return_lag1", "return_lag2", "volatility")
RETURN_FEATURES = (
    *(f"{name}_or_0" for name in _NULLABLE_INPUTS),
    *("has_weather", "dow", "season_number", "storage_report"),
)


def with_return_features(market_features_df: DataFrame) -> DataFrame:
    """Add ``RETURN_FEATURES``, filling null inputs with 0 so that no rows are dropped."""
    return market_features_df.withColumns(
        {
            **{
                f"{name}_or_0": F.expr(f"coalesce({name}, 0D)")
                for name in _NULLABLE_INPUTS
            },
            "has_weather": F.isnotnull("hdd_surprise"),
            "season_number": season_number("trade_day"),
        }
    )


def fit_return_model(
    rows: DataFrame, settings: BoostingSettings = RETURN_SETTINGS
) -> BoostedModel:
    """Fit the return model on labelled rows from :func:`with_return_features`."""
    return BoostedModel.fit(rows, RETURN_FEATURES, "label", settings)


def predict_by_block(
    market_features_df: DataFrame,
    blocks: int = splits.DEFAULT_FOLDS,
    settings: BoostingSettings = RETURN_SETTINGS,
) -> DataFrame:
    """Predict each block of trading days after the first, training on the returns known before it."""
    labelled_df = _prepare_labelled_rows(market_features_df)
    days_df = splits.chronological_blocks(
        splits.distinct_days(labelled_df, "trade_day"), blocks, "trade_day"
    )
    block_starts = (
        days_df.filter("block > 1").groupBy("block").agg(F.min("trade_day")).collect()
    )
    block_by_start = {start: F.lit(block) for block, start in block_starts}
    return _walk_forward(labelled_df, list(block_by_start), settings).select(
        *HUB_DAY_KEY,
        _lookup_by_period(block_by_start).cast("int").alias("block"),
        "train_rows",
        "label",
        "prediction",
        F.expr("prediction * label > 0 AS direction_hit"),
    )


def predict_by_quarter(
    market_features_df: DataFrame, settings: BoostingSettings = RETURN_SETTINGS
) -> DataFrame:
    """Predict each calendar quarter from the returns known before it, skipping quarters with no training data."""
    labelled_df = _prepare_labelled_rows(market_features_df)
    quarter_starts = [
        start
        for (start,) in labelled_df.select(F.trunc("trade_day", "quarter"))
        .distinct()
        .collect()
    ]
    return (
        _walk_forward(labelled_df, quarter_starts, settings)
        .filter("train_rows > 0")
        .select(*HUB_DAY_KEY, "train_rows", "label", "interval_width", "prediction")
    )


def _prepare_labelled_rows(market_features_df: DataFrame) -> DataFrame:
    labelled_df = with_return_features(market_features_df.filter("label IS NOT NULL"))
    return materialize(with_vectors(labelled_df, RETURN_FEATURES))


def _walk_forward(
    rows: DataFrame, refit_days: list[date], settings: BoostingSettings
) -> DataFrame:
    """Add a walk-forward ``prediction``, retraining on each refit day using earlier labels only."""
    labels_per_day = splits.distinct_days(rows, "label_day").collect()
    train_sizes = {
        start: sum(n for day, n in labels_per_day if day < start)
        for start in refit_days
    }
    models = map_concurrently(
        (start for start, size in train_sizes.items() if size),
        lambda start: fit_return_model(
            rows.filter(F.col("label_day") < start), settings
        ),
    )
    predictions = dict.fromkeys(refit_days, F.lit(0.0))
    for start, model in models.items():
        rows = model.predict(rows, f"from_{start:%Y%m%d}")
        predictions[start] = F.col(f"from_{start:%Y%m%d}")
    train_rows = _lookup_by_period(
        {start: F.lit(size) for start, size in train_sizes.items()}
    )
    # The optimizer inlines each model into its CASE WHEN branch, so each row is scored by only one model.
    return rows.withColumns(
        {
            "train_rows": train_rows.cast("long"),
            "prediction": _lookup_by_period(predictions).cast("double"),
        }
    ).filter("train_rows IS NOT NULL")


def _lookup_by_period(values: Mapping[date, Column]) -> Column:
    """Return the value for the latest period starting on or before ``trade_day``, or null if there is none."""
    case_expr = F.when(F.lit(False), None)
    for start in sorted(values, reverse=True):
        case_expr = case_expr.when(F.col("trade_day") >= start, values[start])
    return case_expr
