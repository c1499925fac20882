"""Degree days, climate normals, anomalies and heat/cold waves, computed from days that have readings."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.functions.numbers import ceil_fraction, is_finite
from stationcast.functions.statistics import weighted_mean
from stationcast.functions.temperature import degree_days
from stationcast.operators.reshape import alias_columns, unpivot_cases
from stationcast.variables import DAY_KEY

NORMAL_YEARS = 30

# Maps each wave kind to its temperature column, sort order (most extreme first) and
# threshold comparison operator.
WAVE_KINDS = {
    "heat": ("tmax_f", F.desc, operator.ge),
    "cold": ("tmin_f", F.asc, operator.le),
}


def month_to_date_degree_days(daily: DataFrame) -> DataFrame:
    """Compute daily heating and cooling degree days and their month-to-date totals."""
    mtd_window = Window.partitionBy("station_id", "_month").orderBy("local_day")
    return (
        daily.select(*DAY_KEY, "tavg_f")
        .withColumns(
            {**degree_days(F.col("tavg_f")), "_month": F.trunc("local_day", "month")}
        )
        .withColumns(
            {f"{kind}_mtd": F.sum(kind).over(mtd_window) for kind in ("hdd", "cdd")}
        )
        .drop("_month")
    )


def hub_members(stations: DataFrame) -> DataFrame:
    """Return the stations that belong to a market region: those with a hub and a finite, positive weight."""
    has_valid_weight = is_finite("load_weight") & (F.col("load_weight") > 0)
    members = stations.filter(F.isnotnull("hub_id") & has_valid_weight)
    return members.select("station_id", "hub_id", "load_weight")


def hub_degree_day_index(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum each hub's daily degree days by month, load-weighted across the reporting stations."""
    month_window = Window.partitionBy(
        "station_id", F.trunc("local_day", "month")
    ).orderBy("local_day")
    # Flag each station's first row of the month so a sum can replace the distinct count.
    station_days = daily.join(hub_members(stations), "station_id").withColumn(
        "joins_month", F.row_number().over(month_window) == 1
    )
    hub_days = station_days.groupBy("hub_id", "local_day").agg(
        F.count_if("joins_month").alias("n_joined"),
        *(
            weighted_mean(value, F.col("load_weight")).alias(kind)
            for kind, value in degree_days(F.col("tavg_f")).items()
        ),
    )
    return hub_days.groupBy(
        "hub_id", F.trunc("local_day", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_days"),
        F.sum("n_joined").alias("n_stations"),
        F.sum("hdd").alias("hdd_index"),
        F.sum("cdd").alias("cdd_index"),
    )


def climate_normals(daily: DataFrame, years: int = NORMAL_YEARS) -> DataFrame:
    """Compute means by month and day over each station's most recent ``years`` calendar years."""
    last_year = F.max(F.year("local_day")).over(Window.partitionBy("station_id"))
    measures = {name: F.col(f"{name}_f") for name in ("tmax", "tmin", "tavg")}
    measures |= degree_days(F.col("tavg_f"))
    return (
        daily.withColumn("_age", last_year - F.year("local_day"))
        .filter(F.col("_age") < years)
        .groupBy(
            "station_id",
            F.month("local_day").alias("month"),
            F.dayofmonth("local_day").alias("day_of_month"),
        )
        .agg(
            F.count("*").cast("int").alias("n_years"),
            *(F.avg(value).alias(f"{name}_normal") for name, value in measures.items()),
            F.stddev_samp("tavg_f").alias("tavg_std"),
        )
    )


def temperature_anomalies(daily: DataFrame, years: int = NORMAL_YEARS) -> DataFrame:
    """Compute each day's deviation from the mean temperature for that date, using prior years only."""
    lookback_window = _prior_years_window(years)
    normal = F.avg("tavg_f").over(lookback_window)
    return _with_date_parts(daily, "local_day").select(
        *DAY_KEY,
        "tavg_f",
        F.count("tavg_f").over(lookback_window).cast("int").alias("n_years"),
        normal.alias("tavg_normal"),
        (F.col("tavg_f") - normal).alias("anomaly"),
    )


def with_prior_normals(
    forecasts: DataFrame,
    daily: DataFrame,
    measures: Mapping[str, Column],
    years: int = NORMAL_YEARS,
) -> DataFrame:
    """Add the means of daily ``measures`` for each forecast's ``target_day`` over prior years.

    Forecasts and observations are unioned and share one window. This avoids a join that would fan out
    each forecast to one row per prior year.
    """
    observed = daily.select(
        "station_id", F.col("local_day").alias("target_day"), *alias_columns(measures)
    )
    combined = forecasts.withColumn("_is_forecast", F.lit(True)).unionByName(
        observed, allowMissingColumns=True
    )
    lookback_window = _prior_years_window(years)
    return (
        _with_date_parts(combined, "target_day")
        .withColumns({name: F.avg(name).over(lookback_window) for name in measures})
        .filter("_is_forecast")
        .select(*forecasts.columns, *measures)
    )


def with_heat_cold_waves(
    daily: DataFrame, tail_fraction: float = 0.1, min_days: int = 3
) -> DataFrame:
    """Add ``{kind}_threshold`` and ``{kind}_wave``, an ID shared by all days in the same wave.

    The threshold is the cutoff for the station's most extreme ``tail_fraction`` of days. A wave is at least
    ``min_days`` consecutive days at or beyond the threshold. The ID is null outside waves.
    """
    station_window = Window.partitionBy("station_id")
    threshold_rank = ceil_fraction(F.count("*").over(station_window), tail_fraction)
    for kind, (value_col, sort_order, compare) in WAVE_KINDS.items():
        threshold_col = f"{kind}_threshold"
        wave_col = f"{kind}_wave"
        rank = F.row_number().over(station_window.orderBy(sort_order(value_col)))
        is_extreme = compare(F.col(value_col), F.col(threshold_col))
        # Gaps and islands: the date minus the running count is constant across consecutive extreme days.
        run_id = F.unix_date("local_day") - F.count_if(is_extreme).over(
            station_window.orderBy("local_day")
        )
        run_length = F.count(wave_col).over(Window.partitionBy("station_id", wave_col))
        daily = (
            daily.withColumn(
                threshold_col, F.when(rank == threshold_rank, F.col(value_col))
            )
            .withColumn(threshold_col, F.max(threshold_col).over(station_window))
            .withColumn(wave_col, F.when(is_extreme, run_id))
            .withColumn(wave_col, F.when(run_length >= min_days, F.col(wave_col)))
        )
    return daily


def summarize_waves(wave_days: DataFrame) -> DataFrame:
    """Return one row per wave found by :func:`with_heat_cold_waves`, with its dates, threshold and peak."""
    cols_by_kind = {
        kind: {
            "wave": F.col(f"{kind}_wave"),
            "threshold_f": F.col(f"{kind}_threshold"),
            "value": F.col(value_col),
        }
        for kind, (value_col, _, _) in WAVE_KINDS.items()
    }
    peak = F.when(F.col("kind") == "heat", F.max("value")).otherwise(F.min("value"))
    return (
        wave_days.select(*DAY_KEY, unpivot_cases("kind", cols_by_kind))
        .filter("wave IS NOT NULL")
        .groupBy("station_id", "kind", "wave")
        .agg(
            F.min("local_day").alias("first_day"),
            F.max("local_day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.max("threshold_f").alias("threshold_f"),
            peak.alias("peak_f"),
        )
        .drop("wave")
    )


def monthly_percentiles(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_2m", "precipitation", "wind_speed_10m"),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate P10, P50 and P90 per station, month of the year and measure using mergeable sketches."""
    summaries = [
        F.struct(
            F.min(measure).alias("min_value"),
            F.percentile_approx(measure, [0.1, 0.5, 0.9], round(1 / rank_error)).alias(
                "estimates"
            ),
            F.max(measure).alias("max_value"),
        ).alias(measure)
        for measure in measures
    ]
    return (
        readings.groupBy("station_id", F.month("local_day").alias("month"))
        .agg(F.count("*").alias("n_readings"), *summaries)
        .unpivot(
            ["station_id", "month", "n_readings"], list(measures), "measure", "summary"
        )
        .selectExpr(
            "station_id",
            "month",
            "measure",
            "n_readings",
            "summary.min_value",
            "summary.estimates[0] AS p10",
            "summary.estimates[1] AS p50",
            "summary.estimates[2] AS p90",
            "summary.max_value",
        )
    )


def _with_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns(
        {
            "_year": F.year(date_col),
            "_date": F.month(date_col) * 100 + F.dayofmonth(date_col),
        }
    )


def _prior_years_window(years: int) -> WindowSpec:
    return (
        Window.partitionBy("station_id", "_date")
        .orderBy("_year")
        .rangeBetween(-years, -1)
    )
