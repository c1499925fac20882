"""Short sliding windows with a ten-minute step, and temperature band probabilities derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.statistics import MIN_SIGMA, rounded_range_probability
from stationcast.functions.temperature import ROUNDING_TOLERANCE
from stationcast.functions.times import (
    SECONDS_PER_DAY,
    SLOT_MINUTES,
    period_index,
    slot_end,
    slot_index,
)

BAND_WINDOW_MINUTES = 30


def count_slots(minutes: int) -> int:
    """Return the number of slots in a window of the given duration."""
    if minutes <= 0 or minutes % SLOT_MINUTES:
        raise ValueError(
            f"A window must last a positive multiple of {SLOT_MINUTES} minutes"
        )
    return minutes // SLOT_MINUTES


def explode_sliding_windows(
    df: DataFrame, lookback_minutes: Sequence[int]
) -> DataFrame:
    """Explode each row into one per window covering its ``slot``, adding ``lookback_minutes`` and ``window_end``."""
    windows = [
        F.struct(
            F.lit(minutes).alias("lookback_minutes"),
            F.lit(slot_offset).alias("_slots_later"),
        )
        for minutes in lookback_minutes
        for slot_offset in range(count_slots(minutes))
    ]
    return (
        df.select("*", F.inline(F.array(*windows)))
        .withColumn("window_end", slot_end(F.expr("slot + _slots_later")))
        .drop("_slots_later")
    )


def temperature_windows(
    readings: DataFrame, minutes: int = BAND_WINDOW_MINUTES
) -> DataFrame:
    """Compute each station's temperature mean and standard deviation for windows with at least two readings.

    Readings are partitioned by the day their windows end before being exploded per window.
    Readings too far from any other to share a window are filtered out before that explode.
    """

    def to_day_index(window_end: Column) -> Column:
        return period_index(window_end, SECONDS_PER_DAY)

    slot = F.col("slot")
    max_slot_gap = count_slots(minutes) - 1
    day_window = Window.partitionBy("station_id", "_day").orderBy("slot")
    readings_with_neighbours = (
        readings.select("station_id", slot_index("ts").alias("slot"), "temperature_2m")
        .withColumn(
            "_day",
            F.explode(
                F.sequence(
                    to_day_index(slot_end(slot)),
                    to_day_index(slot_end(slot + max_slot_gap)),
                )
            ),
        )
        .withColumn(
            "_nearest",
            F.least(
                slot - F.lag(slot).over(day_window),
                F.lead(slot).over(day_window) - slot,
            ),
        )
        .filter(F.col("_nearest") <= max_slot_gap)
    )
    return (
        explode_sliding_windows(readings_with_neighbours, [minutes])
        .filter(to_day_index(F.col("window_end")) == F.col("_day"))
        .groupBy("station_id", "_day", "window_end")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("temperature_2m").alias("mu"),
            F.greatest(F.stddev_samp("temperature_2m"), F.lit(MIN_SIGMA)).alias(
                "sigma"
            ),
        )
        .filter("n_readings >= 2")
        .drop("_day")
    )


def band_grid(windows: DataFrame, bands_per_side: int = 2, width: int = 2) -> DataFrame:
    """Compute probabilities for adjacent ``width``-degree bands around ``mu``. The outer two are open-ended."""
    band = F.col("band")
    # Add as doubles so the bounds of an extreme reading saturate instead of overflowing and failing the job.
    lower_bound = (
        F.floor(F.col("mu") + ROUNDING_TOLERANCE).cast("double") + width * band
    )
    bounds = {
        "low_f": F.when(band > -bands_per_side, F.floor(lower_bound)),
        "high_f": F.when(band < bands_per_side, F.floor(lower_bound + (width - 1))),
    }
    probability = rounded_range_probability(
        *map(F.col, ("low_f", "high_f", "mu", "sigma"))
    )
    return (
        windows.withColumn(
            "band", F.explode(F.lit(list(range(-bands_per_side, bands_per_side + 1))))
        )
        .withColumns(bounds)
        .withColumn("probability", probability)
    )
