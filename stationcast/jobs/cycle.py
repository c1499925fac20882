"""One production cycle: ingest, features, weather models, market model, health checks, signals and a log."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import decision_time, first_decision_day
from stationcast.models.boosting import BoostedModel, BoostingSettings
from stationcast.models.next_day import NEXT_DAY_SETTINGS, Holdout, NextDayModels
from stationcast.models.returns import (
    RETURN_SETTINGS,
    fit_return_model,
    with_return_features,
)
from stationcast.operators.daily_features import unlabelled_daily_features
from stationcast.operators.forecasts import (
    LAST_COMPLETE_DAY_LAG,
    latest_runs_at_decision_time,
    regional_surprise,
)
from stationcast.operators.health import PauseThresholds, trading_pauses
from stationcast.operators.hubs import (
    HUB_DAY_KEY,
    WEATHER_SIGNALS,
    PositionRule,
    market_features,
)
from stationcast.sources import archive, filesystem
from stationcast.sources.reports import write_report
from stationcast.sources.tables import SCHEMAS, read_table, table_path
from stationcast.sources.workspace import materialize, scratch_block
from stationcast.streaming.base import read_file_stream, combine
from stationcast.streaming.observations import DailyStream
from stationcast.variables import READING_KEY

# Provider name for the cycle's own forecasts when they are unioned with external forecasts.
OWN_PROVIDER = "stationcast"

_STREAMED_TABLES = ("observations", "archive_responses")
_STATIC_TABLES = ("stations", "nwp_forecasts", "hub_prices", "holidays")
_STORED_STAGES = ("weather_forecasts", "market_features", "health", "signals")


@dataclass(frozen=True)
class CycleSettings:
    """Model hyperparameters, the position rule and the thresholds for pausing trading at a hub."""

    weather: BoostingSettings = NEXT_DAY_SETTINGS
    market: BoostingSettings = RETURN_SETTINGS
    rule: PositionRule = PositionRule()
    limits: PauseThresholds = PauseThresholds()
    max_abs_prediction: float = 0.25


def run_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    decision_day: date,
    models_id: str | None = None,
    settings: CycleSettings = CycleSettings(),
) -> DataFrame:
    """Compute each hub's position as of 18:00 UTC on ``decision_day`` from the tables in ``data_dir``.

    All stages share this cutoff. The weather models forecast the next day from the last complete day.
    Only readings, prices and external forecasts available by the cutoff are used, and staleness is
    measured from it. Run backfills in date order, because ingested data stays visible to all cycles.

    Ingestion is incremental and reads only unprocessed files. Each later stage is checkpointed under
    ``cycles/{decision_day}``, and a rerun resumes after the last completed stage. Cycles with the same
    ``models_id``, such as a quarter's name, reuse the models trained by the first of those cycles.
    """
    cycle_dir = f"{output_dir}/cycles/{decision_day}"
    models_dir = f"{output_dir}/models/{models_id or decision_day}"
    stations, nwp_df, prices_df, holidays_df = (
        read_table(spark, data_dir, name) for name in _STATIC_TABLES
    )
    runs_df = latest_runs_at_decision_time(nwp_df)

    def run_stage(path: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        _run_once(spark, path, lambda: build_df().write.parquet(path, mode="overwrite"))
        return spark.read.parquet(path)

    daily_stream = KnownDaysStream(
        spark, f"{output_dir}/history", stations, decision_day
    )
    input_streams = [
        read_file_stream(spark, name, table_path(data_dir, name))
        for name in _STREAMED_TABLES
    ]
    _run_once(
        spark,
        f"{cycle_dir}/ingest",
        lambda: daily_stream.catch_up(combine(*input_streams)),
    )
    with scratch_block(spark):
        daily_df = materialize(
            daily_stream.result().filter(F.col("local_day") < decision_day)
        )
        weather_models, cutoffs_df = _load_or_train_weather_models(
            daily_df, f"{models_dir}/weather", settings.weather
        )
        forecasts_df = run_stage(
            f"{cycle_dir}/weather_forecasts",
            lambda: _forecast_out_of_sample(weather_models, cutoffs_df, daily_df),
        )
        features_df = run_stage(
            f"{cycle_dir}/market_features",
            lambda: _build_market_features(
                prices_df,
                _compute_surprises(runs_df, forecasts_df, daily_df, stations),
                decision_day,
            ),
        )
        market_model = _load_or_train_market_model(
            features_df, f"{models_dir}/market", settings.market
        )
        today_df = features_df.filter(F.col("trade_day") == decision_day)
        observed_df = daily_df.withColumnRenamed("tmax_f", "tmax_known")
        health_df = run_stage(
            f"{cycle_dir}/health",
            lambda: trading_pauses(
                today_df, prices_df, runs_df, observed_df, stations, settings.limits
            ),
        )
        signals_df = run_stage(
            f"{cycle_dir}/signals",
            lambda: _generate_signals(
                market_model.predict(today_df), health_df, holidays_df, settings
            ),
        )

    run_log = {
        "decision_day": decision_day,
        "inputs": {
            name: filesystem.describe_path(spark, table_path(data_dir, name))
            for name in (*_STREAMED_TABLES, *_STATIC_TABLES)
        },
        "outputs": {
            name: filesystem.describe_path(spark, f"{cycle_dir}/{name}")
            for name in _STORED_STAGES
        },
        "model_versions": {
            "tmax": weather_models.tmax.version,
            "tmin": weather_models.tmin.version,
            "market": market_model.version,
        },
        "settings": asdict(settings),
    }
    _run_once(
        spark,
        f"{cycle_dir}/log",
        lambda: write_report(spark, f"{cycle_dir}/log.json", run_log),
    )
    return signals_df


class KnownDaysStream(DailyStream):
    """Daily aggregates of the observations and archive responses available at a day's decision time.

    Archive rows use their landing time as the load time. Rows that arrive after the cutoff are
    buffered in a table for a later decision day.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        stations: DataFrame | None,
        decision_day: date,
    ) -> None:
        super().__init__(spark, base_dir, stations)
        self.is_due = F.col("due_day") <= decision_day
        schema = f"""
            {SCHEMAS["observations"]}, response_id bigint, landed_at timestamp, http_status int, payload string,
            due_day date"""
        self.waiting = self.table(
            "waiting", schema, [*READING_KEY, "loaded_at", "response_id"], day="due_day"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        due_df = self.waiting.read().filter(self.is_due)
        if not due_df.isEmpty():
            with scratch_block(self.spark):
                self._ingest(due_df)
            self.waiting.delete(due_df)
        return super().catch_up(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        arrivals_df = batch_df.withColumn(
            "arrived_at", F.coalesce("loaded_at", "landed_at")
        )
        arrivals_df = arrivals_df.withColumn(
            "due_day", first_decision_day("arrived_at")
        )
        self.waiting.upsert(
            arrivals_df.filter(~self.is_due).dropDuplicates(self.waiting.keys)
        )
        self._ingest(arrivals_df.filter(self.is_due | F.isnull("due_day")))

    def _ingest(self, batch_df: DataFrame) -> None:
        responses_df = batch_df.filter("response_id IS NOT NULL").select(
            "response_id", "station_id", "landed_at", "http_status", "payload"
        )
        parsed_df = archive.parse_and_materialize(responses_df)
        quarantine_table = self.table(
            "quarantine", archive.RESPONSE_STATUS_SCHEMA, ["response_id"]
        )
        quarantine_table.upsert(
            archive.select_response_statuses(parsed_df.filter("status != 'ok'"))
        )
        # Add one microsecond so an archive row takes precedence over an observation loaded at the same time.
        loaded_at = F.timestamp_micros(F.unix_micros("landed_at") + 1)
        archive_df = archive.extract_archive_readings(parsed_df).withColumn(
            "loaded_at", loaded_at
        )
        self.merge(combine(batch_df.filter("ts IS NOT NULL"), archive_df))


def _run_once(spark: SparkSession, path: str, action: Callable[[], object]) -> None:
    marker_path = f"{path}.done"
    if not filesystem.exists(spark, marker_path):
        action()
        filesystem.write_text(spark, marker_path, "")


def _load_or_train_weather_models(
    daily_df: DataFrame, path: str, settings: BoostingSettings
) -> tuple[NextDayModels, DataFrame]:
    """Load or train the weather models, and return them with each station's training cutoff (``seen_until``)."""
    spark = daily_df.sparkSession

    def train_and_save() -> None:
        holdout = Holdout.of(daily_df, horizon=LAST_COMPLETE_DAY_LAG)
        NextDayModels.fit(holdout, settings).save(spark, path)
        cutoffs_df = holdout.train.groupBy("station_id").agg(
            F.max("local_day").alias("seen_until")
        )
        cutoffs_df.write.parquet(f"{path}/seen", mode="overwrite")

    _run_once(spark, path, train_and_save)
    return NextDayModels.load(spark, path), spark.read.parquet(f"{path}/seen")


def _forecast_out_of_sample(
    models: NextDayModels, cutoffs_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Forecast from all days after the training cutoff, so the market model trains on realistic forecast errors."""
    features_df = unlabelled_daily_features(daily_df).join(
        cutoffs_df, "station_id", "left"
    )
    return models.forecast(
        features_df.filter("seen_until IS NULL OR local_day > seen_until")
    )


def _load_or_train_market_model(
    features_df: DataFrame, path: str, settings: BoostingSettings
) -> BoostedModel:
    spark = features_df.sparkSession
    labelled_df = features_df.filter("label IS NOT NULL")
    _run_once(
        spark, path, lambda: fit_return_model(labelled_df, settings).save(spark, path)
    )
    return BoostedModel.load(spark, path)


def _compute_surprises(
    runs_df: DataFrame,
    forecasts_df: DataFrame,
    daily_df: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    internal_runs_df = forecasts_df.selectExpr(
        "station_id",
        f"'{OWN_PROVIDER}' AS provider",
        "forecast_day AS target_day",
        "(tmax_pred + tmin_pred) / 2 AS tavg_f",
    )
    return regional_surprise(
        runs_df.unionByName(internal_runs_df, allowMissingColumns=True),
        daily_df,
        stations,
    )


def _build_market_features(
    prices_df: DataFrame, surprises_df: DataFrame, decision_day: date
) -> DataFrame:
    """Build point-in-time features for past trading days, plus an unlabelled row per hub for ``decision_day``."""
    today = F.lit(decision_day)
    published_df = prices_df.filter(
        (F.col("trade_day") < today)
        & (F.col("published_at") <= decision_time(today, 0))
    )
    # Today's close is not yet available and is not a model input, so a placeholder price is safe.
    # Storage reports are scheduled, so that flag is known in advance.
    placeholder_df = prices_df.groupBy("hub_id").agg(
        today.alias("trade_day"),
        F.lit(1.0).alias("close_price"),
        F.bool_or(F.col("storage_report") & (F.col("trade_day") == today)).alias(
            "storage_report"
        ),
    )
    features_df = market_features(
        published_df.unionByName(placeholder_df, allowMissingColumns=True), surprises_df
    )
    return with_return_features(
        features_df.withColumn(
            "label", F.when(F.col("label_day") < today, F.col("label"))
        )
    )


def _generate_signals(
    predictions_df: DataFrame,
    health_df: DataFrame,
    holidays_df: DataFrame,
    settings: CycleSettings,
) -> DataFrame:
    """Compute each hub's position. Paused hubs get a zero position, with the reasons in ``pause_reasons``.

    Trading also pauses the day before a holiday, because the position could not be closed the next day.
    """
    holiday_eves_df = holidays_df.selectExpr(
        "date_sub(holiday_date, 1) AS trade_day", "true AS holiday_eve"
    ).distinct()
    additional_reasons = F.array(
        F.when(~F.col("has_weather"), "no_weather"),
        F.when(
            F.abs("prediction") > settings.max_abs_prediction,
            "prediction_out_of_bounds",
        ),
        F.when(F.col("holiday_eve"), "holiday"),
    )
    pause_reasons = F.concat("pause_reasons", F.array_compact(additional_reasons))
    return (
        predictions_df.join(health_df, list(HUB_DAY_KEY))
        .join(holiday_eves_df, "trade_day", "left")
        .select(
            *HUB_DAY_KEY,
            *WEATHER_SIGNALS,
            "prediction",
            pause_reasons.alias("pause_reasons"),
        )
        .withColumn(
            "position",
            F.when(F.size("pause_reasons") == 0, settings.rule.position()).otherwise(
                0.0
            ),
        )
    )
