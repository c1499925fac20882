"""Merge stored histories and CSV exports with different schemas into one time series per station."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.jobs.ingest import parse_and_quarantine_lines
from stationcast.operators.cleaning import clean_readings, with_local_day
from stationcast.sources import csv_files
from stationcast.sources.exports import write_parquet
from stationcast.sources.history import UNNAMED_STATION, History
from stationcast.sources.tables import read_stations
from stationcast.variables import DEFAULT_ZONE, READING_KEY, VARIABLES


def import_files(
    spark: SparkSession,
    csv_path: str,
    parquet_paths: Sequence[str],
    output_dir: str,
    stations_path: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run :func:`import_history` on a CSV file or directory and any number of Parquet histories."""
    histories = [History(spark, path) for path in parquet_paths]
    lines_df = csv_files.read_data_lines(spark, csv_path)
    return import_history(
        lines_df, histories, output_dir, read_stations(spark, stations_path), zone
    )


def import_history(
    lines_df: DataFrame,
    histories: Sequence[History],
    output_dir: str,
    stations_df: DataFrame | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Write readings deduplicated by station and timestamp to ``parquet``; list invalid CSVs in ``quarantine``.

    Each source is cleaned on the variables it provides; the others stay null. Deduplication selects a
    whole row from one source, preferring a history, then the CSV line with the fewest nulls, then the last
    file and line. ``n_candidates`` and ``temperature_spread`` show where sources overlap and conflict.
    """
    candidates_df = _filter_complete_lines(
        parse_and_quarantine_lines(lines_df, output_dir)
    )
    for history in histories:
        candidates_df = candidates_df.unionByName(
            clean_readings(history.observations()), allowMissingColumns=True
        )
    non_null_count = reduce(add, (F.isnotnull(name).cast("int") for name in VARIABLES))
    ranking_struct = F.struct(
        F.isnull("file_id"), non_null_count, "file_id", "line_no", *VARIABLES
    )
    deduplicated_df = candidates_df.groupBy(*READING_KEY).agg(
        F.max(ranking_struct).alias("winner"),
        F.count("*").alias("n_candidates"),
        F.expr("max(temperature_2m) - min(temperature_2m) AS temperature_spread"),
    )
    readings_df = with_local_day(deduplicated_df, stations_df, zone).select(
        *READING_KEY,
        "local_day",
        *(f"winner.{name}" for name in (*VARIABLES, "file_id")),
        "n_candidates",
        "temperature_spread",
    )
    return write_parquet(readings_df, f"{output_dir}/parquet")


def _filter_complete_lines(parsed_df: DataFrame) -> DataFrame:
    """Keep lines with a value for every variable in their header, which must include at least one variable."""
    in_header = {name: F.isnotnull(f"layout.{name}") for name in VARIABLES}
    filled_precipitation = F.when(
        in_header["precipitation"], F.coalesce("precipitation", F.lit(0.0))
    )
    is_complete = reduce(
        and_, (F.isnotnull(name) | ~in_header[name] for name in VARIABLES)
    )
    return (
        parsed_df.withColumn("precipitation", filled_precipitation)
        .filter(is_complete & reduce(or_, in_header.values()))
        .fillna({"station_id": UNNAMED_STATION})
        .drop("layout", "bad_time")
    )
