"""Clean and deduplicate versioned readings to one row per station and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.numbers import finite, is_finite
from stationcast.functions.times import local_day
from stationcast.operators.joins import join_lookup
from stationcast.operators.sequences import repartition_by_time_slice, latest_per_key
from stationcast.variables import DEFAULT_ZONE, READING_KEY, VARIABLES

# Extra rows that earliest_readings fetches on each attempt before falling back to cleaning the full history.
_SPARE_ROWS = (2**8, 2**16)


def existing_columns(df: DataFrame, names: Sequence[str] = VARIABLES) -> list[str]:
    """Return the ``names`` that are columns of ``df``. A dataset may not include every variable."""
    return [name for name in names if name in df.columns]


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null or non-finite precipitation with zero, since gauges do not report in dry weather."""
    if "precipitation" not in df.columns:
        return df
    return df.withColumn(
        "precipitation", F.coalesce(finite("precipitation"), F.lit(0.0))
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows in which any variable is null, NaN or infinite."""
    return df.filter(is_finite(*existing_columns(df)))


def mark_complete(df: DataFrame) -> DataFrame:
    """Fill missing precipitation and add a ``complete`` flag, true when all required variables are finite.

    Computing the flag at scan time lets Spark prune unused columns from all downstream shuffles.
    """
    required_cols = [name for name in existing_columns(df) if name != "precipitation"]
    return fill_missing(df).withColumn("complete", is_finite(*required_cols))


def deduplicate_readings(observations: DataFrame) -> DataFrame:
    """Keep the most recently loaded version of each reading. A revision replaces the whole row.

    Without a ``loaded_at`` column, prefer complete versions and break ties by the greatest values.
    """
    return latest_per_key(
        observations, ["ts", "station_id"], _version_order_columns(observations)
    )


def clean_readings(observations: DataFrame) -> DataFrame:
    """Keep the latest version of each reading if it is complete, with no fallback to older versions."""
    return (
        deduplicate_readings(mark_complete(observations))
        .filter("complete")
        .drop("complete")
    )


def clean_in_slices(
    observations: DataFrame, columns: Sequence[str], days: int = 30
) -> DataFrame:
    """Return the key, ``columns`` and ``_slice`` of :func:`clean_readings` in one shuffle that lags can reuse."""
    flagged = mark_complete(observations)
    output_cols = [*READING_KEY, *columns]
    order_cols = _version_order_columns(flagged)
    versions = repartition_by_time_slice(
        flagged.select(*dict.fromkeys([*output_cols, *order_cols, "complete"])), days
    )
    return (
        latest_per_key(versions, ["station_id", "_slice", "ts"], order_cols)
        .filter("complete")
        .select(*output_cols, "_slice")
    )


def earliest_readings(observations: DataFrame, n: int) -> DataFrame:
    """Return clean readings up to a cutoff that yields at least ``n`` rows, or all of them if there are fewer.

    All versions of a reading share its ``ts``, so rows after the cutoff cannot affect the result and need no sorting.
    """
    timestamps = (
        mark_complete(observations)
        .filter("complete")
        .select(F.unix_micros("ts").alias("micros"))
    )
    for extra_rows in _SPARE_ROWS:
        cutoff_micros = (
            timestamps.orderBy("micros")
            .limit(n + extra_rows)
            .agg(F.max("micros"))
            .first()[0]
        )
        within_cutoff = F.isnull("ts") | (
            F.col("ts") <= F.timestamp_micros(F.lit(cutoff_micros).cast("long"))
        )
        readings = clean_readings(observations.filter(within_cutoff))
        if readings.count() >= n:
            return readings
    return clean_readings(observations)


def with_time_zone(
    df: DataFrame, stations: DataFrame | None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Add each station's time zone as ``tz``, defaulting to ``zone`` for unlisted stations."""
    if stations is None:
        return df.withColumn("tz", F.lit(zone))
    df_with_tz = join_lookup(
        df, stations.select("station_id", "tz"), ["station_id"], "ts", "left"
    )
    return df_with_tz.fillna({"tz": zone})


def with_local_day(
    df: DataFrame, stations: DataFrame | None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Add ``local_day``, the date of ``ts`` in the station's time zone."""
    df_with_tz = with_time_zone(df, stations, zone)
    return df_with_tz.withColumn("local_day", local_day("ts", F.col("tz"))).drop("tz")


def _version_order_columns(observations: DataFrame) -> list[str]:
    return existing_columns(observations, ["loaded_at"]) or existing_columns(
        observations, ["complete", *VARIABLES, "ts"]
    )
