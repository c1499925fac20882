"""Persist a model's training-time feature list and encode new readings to match it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.cleaning import existing_columns
from stationcast.operators.encoding import (
    code_levels,
    indicator_counts,
    with_code_flags,
)
from stationcast.operators.row_features import numeric_feature_names
from stationcast.sources.reports import read_names, write_names
from stationcast.sources.tables import create_small_dataframe
from stationcast.variables import DEFAULT_TARGET, MEASURES, READING_KEY


def store_feature_manifest(
    readings_df: DataFrame, path: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Write the next-reading model's feature list and read it back as a DataFrame.

    ``n_readings`` counts the readings where each indicator is set, which helps identify rare codes.
    """
    spark = readings_df.sparkSession
    counts = indicator_counts(readings_df)
    write_names(
        spark,
        path,
        [
            *numeric_feature_names(existing_columns(readings_df, MEASURES), target),
            *counts,
        ],
    )
    indexed_names = enumerate(read_names(spark, path), start=1)
    rows = [(position, name, counts.get(name)) for position, name in indexed_names]
    return create_small_dataframe(
        spark, rows, "position int, name string, n_readings bigint"
    )


def store_code_levels(readings_df: DataFrame, cutoff: datetime, path: str) -> None:
    """Write the weather code levels observed before ``cutoff``."""
    write_names(
        readings_df.sparkSession,
        path,
        code_levels(readings_df.filter(F.col("ts") < cutoff)),
    )


def encode_new_readings(
    readings_df: DataFrame, cutoff: datetime, levels_path: str
) -> DataFrame:
    """One-hot encode readings at or after ``cutoff`` with the saved levels. Unseen codes do not alter the levels."""
    levels = read_names(readings_df.sparkSession, levels_path)
    new_readings_df = readings_df.filter(F.col("ts") >= cutoff).select(
        *READING_KEY, "weather_code"
    )
    return with_code_flags(new_readings_df, levels)
