"""Bias-corrected forecasts one and two days ahead, and their surprise (corrected minus official)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.statistics import weighted_mean
from stationcast.functions.temperature import degree_days
from stationcast.models.boosting import BoostedModel, BoostingSettings, with_vectors
from stationcast.models.next_day import NEXT_DAY_SETTINGS
from stationcast.operators.climate import hub_members
from stationcast.operators.forecasts import TEMPERATURES, latest_runs_at_decision_time
from stationcast.operators.joins import join_lookup
from stationcast.operators.reshape import alias_columns, unpivot_cases
from stationcast.operators.splits import chronological_holdout, distinct_days
from stationcast.sources.workspace import materialize
from stationcast.tasks import map_concurrently
from stationcast.variables import TARGET_KEY

OFFICIAL_PROVIDER = "alderwind"
LEADS = (1, 2)

_BIAS_DAYS = 60
_FEATURES = (
    "lead_days",
    "n_misses",
    *(f"{name}_{kind}" for name in TEMPERATURES for kind in ("f", "miss")),
)


def two_day_outlook(
    forecasts_df: DataFrame,
    daily_df: DataFrame,
    provider: str = OFFICIAL_PROVIDER,
    settings: BoostingSettings = NEXT_DAY_SETTINGS,
) -> DataFrame:
    """Return corrected and official highs, lows and degree days per lead for the latest 20% of target days.

    One model per target predicts the error of the official forecast from ``provider``, using that forecast and
    its recent errors at the station. It trains on point-in-time outcomes known before the first holdout decision.
    ``daily_df`` comes from :func:`~stationcast.operators.daily.point_in_time_daily_temperatures`.
    """
    examples_df = materialize(
        with_vectors(
            _build_examples(
                forecasts_df.filter(F.col("provider") == provider), daily_df
            ),
            _FEATURES,
        )
    )
    days_df = chronological_holdout(
        distinct_days(examples_df, "target_day"), series=(), day="target_day"
    )
    holdout_start = F.lit(
        days_df.filter("split = 'val'").agg(F.min("target_day")).first()[0]
    ).cast("date")
    official, known, actual = map(_targets, ("f", "known", "final"))

    # A day's outcome only becomes available at the next day's decision time.
    train_df = examples_df.filter(
        (F.datediff(holdout_start, "target_day") > max(LEADS)) & (F.col("n_known") > 0)
    )
    train_df = train_df.withColumns(
        {target: known[target] - official[target] for target in official}
    )
    scored_df = examples_df.filter(F.col("target_day") >= holdout_start)
    if train_df.isEmpty():
        scored_df = scored_df.withColumns(dict.fromkeys(official, F.lit(0.0)))
    else:
        models = map_concurrently(
            official,
            lambda target: BoostedModel.fit(train_df, _FEATURES, target, settings),
        )
        for target, model in models.items():
            scored_df = model.predict(scored_df, target)

    cols_by_target = {
        target: {
            "official": forecast,
            "actual": actual[target],
            "corrected": forecast + F.col(target),
        }
        for target, forecast in official.items()
    }
    return scored_df.select(
        *TARGET_KEY, "lead_days", unpivot_cases("target", cols_by_target)
    ).selectExpr(
        *TARGET_KEY,
        *("lead_days", "target", "official", "actual"),
        "if(target IN ('hdd', 'cdd'), greatest(corrected, 0), corrected) AS prediction",
        "prediction - official AS surprise",
        f"{settings.n_estimators} AS n_trees",
    )


def hub_surprises(outlook_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return the mean degree-day surprise per hub, target day and lead, weighted by station load."""
    surprises = {
        f"{kind}_surprise": weighted_mean(
            F.when(F.col("target") == kind, F.col("surprise")), F.col("load_weight")
        )
        for kind in ("hdd", "cdd")
    }
    joined_df = join_lookup(
        outlook_df, hub_members(stations_df), ["station_id"], "target_day"
    )
    return joined_df.groupBy("hub_id", "target_day", "lead_days").agg(
        *alias_columns(surprises)
    )


def _targets(version: str) -> dict[str, Column]:
    extremes = {name: F.col(f"{name}_{version}") for name in ("tmax", "tmin")}
    return extremes | degree_days(F.col(f"tavg_{version}"))


def _build_examples(official_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join each lead's official forecast to its outcome and add the rolling mean errors as of decision time."""
    forecast_cols = [f"{name}_f" for name in TEMPERATURES]
    lead1_df, lead2_df = (
        latest_runs_at_decision_time(official_df, lead).select(
            *TARGET_KEY, F.lit(lead).alias("lead_days"), *forecast_cols
        )
        for lead in LEADS
    )
    outcomes_df = daily_df.withColumnRenamed("local_day", "target_day")
    examples_df = (
        lead1_df.union(lead2_df).dropna().join(outcomes_df, list(TARGET_KEY), "left")
    )
    day_window = Window.partitionBy("station_id", "lead_days").orderBy("day_number")

    def aggregate_trailing(agg: Column) -> Column:
        frames = {
            lead: day_window.rangeBetween(-lead - _BIAS_DAYS, -lead - 1)
            for lead in LEADS
        }
        return F.coalesce(
            *(
                F.when(F.col("lead_days") == lead, agg.over(frames[lead]))
                for lead in LEADS
            ),
            F.lit(0),
        )

    biases = {
        f"{name}_miss": aggregate_trailing(F.avg(F.expr(f"{name}_known - {name}_f")))
        for name in TEMPERATURES
    }
    return examples_df.withColumn("day_number", F.unix_date("target_day")).withColumns(
        {"n_misses": aggregate_trailing(F.count("tmax_known")), **biases}
    )
