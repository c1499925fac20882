"""Streams of external forecasts: the latest run per day, and error metrics per provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.statistics import mae
from stationcast.operators.forecasts import (
    RUN_KEY,
    latest_runs_at_decision_time,
    deduplicate_runs,
)
from stationcast.operators.verification import high_errors
from stationcast.sources.tables import typed_columns
from stationcast.streaming.base import PersistentStream, refresh_results
from stationcast.streaming.observations import DailyStream
from stationcast.variables import FORECAST_KEY, FORECAST_VALUES

_RUN_SCHEMA = f"""
    station_id bigint, provider string, target_day date, issued_at timestamp,
    available_at timestamp, {typed_columns(FORECAST_VALUES, "double")}"""


class LatestRunStream(PersistentStream):
    """Maintains the latest forecast and the run count per station, provider and target day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.runs = self.table(
            "runs", _RUN_SCHEMA, RUN_KEY, ["available_at"], "target_day"
        )
        self.newest = self.table(
            "newest", f"{_RUN_SCHEMA}, n_runs bigint", FORECAST_KEY, day="target_day"
        )

    def apply(self, batch_df: DataFrame) -> None:
        affected_scope = (
            self.runs.upsert(deduplicate_runs(batch_df))
            .select(*FORECAST_KEY)
            .distinct()
        )
        refresh_results(self.newest, self._derive, self.runs, affected_scope)

    def result(self) -> DataFrame:
        return self.newest.read()

    @staticmethod
    def _derive(runs: DataFrame) -> DataFrame:
        run = F.struct("issued_at", "available_at", *FORECAST_VALUES)
        return (
            runs.groupBy(*FORECAST_KEY)
            .agg(F.max(run).alias("run"), F.count("*").alias("n_runs"))
            .select(*FORECAST_KEY, "run.*", "n_runs")
        )


class ErrorMonitorStream(PersistentStream):
    """Maintains daily-high error metrics per provider and target day, aggregated over all stations.

    Expects the forecast and observation streams unioned with :func:`~stationcast.streaming.base.combine`.
    Both sides are stored, so either may arrive first or be corrected at any time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame | None
    ) -> None:
        super().__init__(spark, folder)
        self.observed = DailyStream(spark, folder, stations)
        self.runs = self.table(
            "runs",
            _RUN_SCHEMA,
            FORECAST_KEY,
            ["issued_at", "available_at"],
            "target_day",
        )
        schema = """
            provider string, target_day date, n_stations bigint, bias double, mae double,
            max_abs_error double"""
        self.snapshots = self.table(
            "snapshots", schema, ["provider", "target_day"], day="target_day"
        )

    def apply(self, batch_df: DataFrame) -> None:
        observed_days = self.observed.merge(batch_df.filter("ts IS NOT NULL")).select(
            "local_day"
        )
        runs = self.runs.upsert(
            latest_runs_at_decision_time(batch_df.filter("provider IS NOT NULL"))
        )
        if self.snapshots.is_new():
            self.snapshots.upsert(self._derive(None))
        else:
            affected_days = runs.select("target_day").union(observed_days).distinct()
            self.snapshots.sync(affected_days, self._derive(affected_days))

    def result(self) -> DataFrame:
        return self.snapshots.read()

    def _derive(self, days: DataFrame | None) -> DataFrame:
        daily_observations = self.observed.days.read(
            None if days is None else days.toDF("local_day")
        )
        return (
            high_errors(self.runs.read(days), daily_observations)
            .filter("error IS NOT NULL")
            .groupBy("provider", "target_day")
            .agg(
                F.count("*").alias("n_stations"),
                F.avg("error").alias("bias"),
                mae("error").alias("mae"),
                F.max(F.abs("error")).alias("max_abs_error"),
            )
        )
