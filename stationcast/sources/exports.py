"""Export readings as Parquet, or as CSV with local UTC offsets. All writes overwrite existing output."""

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.times import format_local_time, parse_timestamp, utc_day
from stationcast.operators.cleaning import with_time_zone
from stationcast.sources.positions import with_line_numbers
from stationcast.sources.tables import VARIABLE_COLUMNS
from stationcast.variables import READING_KEY, VARIABLES

# Enough for 25 years of hourly readings, and small enough to keep read tasks balanced.
LINES_PER_FILE = 250_000

_CSV_SCHEMA = f"station_id bigint, date string, {VARIABLE_COLUMNS}"

# Spark part file names contain the writer task's index and a per-task file counter.
_PART_NAME_PATTERN = r"^part-(\d+)-.*[.-]c(\d+)\."
_STATION_FOLDER_PATTERN = r"/station_id=(-?\d+)/[^/]+$"


def write_parquet(
    df: DataFrame, path: str, partition_by_year: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``partition_by_year`` partitions by the UTC year of ``ts``."""
    output_df = df
    if partition_by_year:
        output_df = df.withColumn("year", F.year(utc_day("ts"))).hint(
            "rebalance", "year"
        )
    output_df.write.parquet(
        path, mode="overwrite", partitionBy="year" if partition_by_year else None
    )
    return (
        df.sparkSession.read.schema(output_df.schema).parquet(path).select(*df.columns)
    )


def with_local_time(readings: DataFrame, stations: DataFrame | None) -> DataFrame:
    """Add ``local_time``: ``ts`` formatted in the station's time zone, including the UTC offset."""
    readings_with_tz = with_time_zone(readings, stations)
    return readings_with_tz.withColumn(
        "local_time", format_local_time("ts", F.col("tz"))
    ).drop("tz")


def write_csv(readings: DataFrame, path: str) -> None:
    """Write readings as CSV with station, date and variable columns. Requires a ``local_time`` column."""
    output_df = readings.selectExpr("station_id", "local_time AS date", *VARIABLES)
    output_df.write.csv(path, mode="overwrite", header=True)


def write_station_csv(
    readings: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write readings as CSV partitioned by station, in time order by file name and line. Requires a ``tz`` column.

    Rows are range-partitioned by station and timestamp, so a large station spans several part files.
    """
    sorted_df = (
        readings.select(*READING_KEY, *VARIABLES, "tz")
        .repartitionByRange(*READING_KEY)
        .sortWithinPartitions(*READING_KEY)
    )
    output_df = sorted_df.select(
        "station_id", format_local_time("ts", F.col("tz")).alias("date"), *VARIABLES
    )
    writer = output_df.write.partitionBy("station_id").option(
        "maxRecordsPerFile", lines_per_file
    )
    writer.csv(path, mode="overwrite", header=True)


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a :func:`write_station_csv` export. ``line_no`` is a row's physical position across its station's files.

    ``multiLine`` keeps each file in one split, so only stations with several files need a line-counting pass.
    """
    lines = spark.read.csv(
        path, schema=_CSV_SCHEMA, header=True, mode="FAILFAST", multiLine=True
    )
    has_multiple_files = F.col("station_id").isin(_find_multi_file_stations(lines))
    part_order = [
        F.regexp_extract("_metadata.file_name", _PART_NAME_PATTERN, group).cast("int")
        for group in (1, 2)
    ]
    return with_line_numbers(
        lines, ["station_id"], *part_order, is_divided=has_multiple_files
    ).select(
        "station_id",
        parse_timestamp(F.col("date")).alias("ts"),
        "line_no",
        F.col("date").alias("date_text"),
        *VARIABLES,
    )


def _find_multi_file_stations(lines: DataFrame) -> list[int]:
    """Return the IDs of stations with multiple files, using the scan's file listing.

    The result is bounded: at most one station per writer task plus one per file that reached the row limit.
    """
    matches = (re.search(_STATION_FOLDER_PATTERN, path) for path in lines.inputFiles())
    file_counts = Counter(int(match[1]) for match in matches if match)
    return [station_id for station_id, n_files in file_counts.items() if n_files > 1]
