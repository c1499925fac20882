"""Readings aggregated by local calendar day.

A daily table has at most 366 rows per station and year, regardless of reporting frequency. Windows
partitioned by station are therefore bounded in size and safe to use on these tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.calendar import subtract_years
from stationcast.functions.times import decision_time
from stationcast.operators.cleaning import mark_complete, with_local_day
from stationcast.variables import DAY_KEY, READING_KEY

TRAINING_YEARS = 10

# Maps each daily column to its aggregate function and hourly source column.
DAILY_VALUES = {
    "tavg_f": (F.avg, "temperature_2m"),
    "tmax_f": (F.max, "temperature_2m"),
    "tmin_f": (F.min, "temperature_2m"),
    "rh_mean": (F.avg, "relative_humidity_2m"),
    "dew_mean": (F.avg, "dew_point_2m"),
    "wind_mean": (F.avg, "wind_speed_10m"),
    "precip_sum": (F.sum, "precipitation"),
}


def summarize_days(readings: DataFrame) -> DataFrame:
    """Compute ``n_readings`` and the daily aggregates for each station and ``local_day`` with readings."""
    agg_exprs = [
        agg_func(measure).alias(name)
        for name, (agg_func, measure) in DAILY_VALUES.items()
    ]
    return readings.groupBy(*DAY_KEY).agg(F.count("*").alias("n_readings"), *agg_exprs)


def fill_calendar_gaps(daily: DataFrame) -> DataFrame:
    """Add missing days in each station's date range, with zero readings and precipitation and nulls elsewhere."""
    day_window = Window.partitionBy("station_id").orderBy("local_day")
    gap_end = F.coalesce(
        F.date_sub(F.lead("local_day").over(day_window), 1), "local_day"
    )
    exploded = daily.withColumn("_until", gap_end).withColumn(
        "_day", F.explode(F.sequence(F.unix_date("local_day"), F.unix_date("_until")))
    )
    is_observed = F.col("_day") == F.unix_date("local_day")
    fill_values = {"n_readings": 0, "precip_sum": 0.0}
    return exploded.select(
        "station_id",
        F.date_from_unix_date("_day").alias("local_day"),
        *(
            F.when(is_observed, F.col(name))
            .otherwise(fill_values.get(name))
            .alias(name)
            for name in ("n_readings", *DAILY_VALUES)
        ),
    )


def trailing_years(daily: DataFrame, years: int = TRAINING_YEARS) -> DataFrame:
    """Keep rows within ``years`` calendar years of each station's last day, including the cutoff date."""
    return (
        _with_cutoff(daily, years).filter("local_day >= cutoff_day").drop("cutoff_day")
    )


def window_span(daily: DataFrame, years: int = TRAINING_YEARS) -> DataFrame:
    """Summarize the bounds, size and completeness of each station's :func:`trailing_years` window."""
    in_window = F.col("local_day") >= F.col("cutoff_day")
    n_readings = F.col("n_readings")
    first_day = F.greatest("cutoff_day", F.min("local_day"))
    n_days = F.datediff(F.max("local_day"), first_day) + 1
    return (
        _with_cutoff(daily, years)
        .groupBy("station_id", "cutoff_day")
        .agg(
            first_day.alias("first_day"),
            F.max("local_day").alias("last_day"),
            n_days.alias("n_days"),
            (n_days - F.count_if(in_window & (n_readings > 0)))
            .cast("int")
            .alias("n_empty_days"),
            F.sum(F.when(in_window, n_readings).otherwise(0)).alias("n_readings"),
            F.sum(F.when(in_window, 0).otherwise(n_readings)).alias("n_older"),
        )
    )


def point_in_time_daily_temperatures(
    observations: DataFrame, stations: DataFrame | None
) -> DataFrame:
    """Return daily temperatures as of the next day's decision time, alongside the final values.

    Backtesting on the final values would introduce look-ahead bias from late-arriving rows and revisions.
    """
    versions = mark_complete(observations).selectExpr(
        *READING_KEY, "loaded_at", "if(complete, temperature_2m, NULL) AS temperature"
    )
    known_at = F.when(
        F.col("loaded_at") <= decision_time(F.col("local_day"), days_before=-1),
        F.col("loaded_at"),
    )
    # Reading keys are nearly unique, so map-side aggregation would hold an entire input split in memory.
    # Both aggregations reuse one shuffle by day, and duplicate readings add no state to either.
    readings = (
        with_local_day(versions, stations)
        .repartition(*DAY_KEY)
        .groupBy(*DAY_KEY, "ts")
        .agg(
            F.max_by("temperature", known_at).alias("known"),
            F.max_by("temperature", "loaded_at").alias("final"),
        )
    )
    agg_funcs = {"n": F.count, "tmax": F.max, "tmin": F.min, "tavg": F.avg}
    return (
        readings.groupBy(*DAY_KEY)
        .agg(
            *(
                agg_func(version).alias(f"{prefix}_{version}")
                for version in ("known", "final")
                for prefix, agg_func in agg_funcs.items()
            )
        )
        .filter("n_known > 0 OR n_final > 0")
    )


def _with_cutoff(daily: DataFrame, years: int) -> DataFrame:
    last_day = F.max("local_day").over(Window.partitionBy("station_id"))
    return daily.withColumn("cutoff_day", subtract_years(last_day, years))
