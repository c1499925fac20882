"""Parse hourly CSV exports whose headers vary between files. Fields are assumed to be unquoted.

The input is either a table of file contents or a folder of files. Both produce a DataFrame of data lines
with ``file_id``, ``station_id``, ``line_no``, ``line`` and ``layout`` (the file's column positions).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.numbers import coerce_numeric, narrow_code
from stationcast.functions.times import try_parse_timestamp
from stationcast.operators.joins import join_lookup
from stationcast.sources.positions import with_line_numbers
from stationcast.sources.workspace import materialize
from stationcast.tasks import repartition_if_small
from stationcast.variables import MEASURES, TIME_COLUMN_NAMES, VARIABLES

LINE_COLUMNS = ("file_id", "line_no", "station_id")

_STATION_FOLDER_PATTERN = r"/station_id=(-?\d+)/"


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``file_text`` into data lines, skipping the header and empty lines."""
    lines = F.array_remove(F.split("file_text", r"\r?\n"), "")
    return repartition_if_small(
        files.select("file_id", "station_id", lines.alias("lines"))
        .withColumn("layout", _column_positions(F.get("lines", 0)))
        .select(
            "file_id",
            "station_id",
            "layout",
            F.posexplode("lines").alias("line_no", "line"),
        )
        .filter("line_no > 0")
    )


def detect_time_columns(files: DataFrame) -> DataFrame:
    """Return the 1-based position and name of each file's time column. Both are null if there is no header."""
    header = F.nullif(
        F.regexp_extract("file_text", r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1),
        F.lit(""),
    )
    position = F.when(F.isnotnull("header"), _column_positions(F.col("header"))["time"])
    return files.withColumn("header", header).select(
        "file_id",
        position.alias("time_column"),
        F.element_at(F.split("header", ","), position).alias("time_name"),
    )


def read_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the data lines of all files in a folder. Files can be any size.

    ``file_id`` is the file path. ``station_id`` comes from an enclosing ``station_id=...`` partition folder, if any.
    """
    raw_lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    lines = raw_lines.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).filter("line != ''")
    numbered_lines = materialize(with_line_numbers(lines, ["file_id"]))
    station_id = F.regexp_extract("file_id", _STATION_FOLDER_PATTERN, 1).try_cast(
        "long"
    )
    headers = numbered_lines.filter("line_no = 1").select(
        "file_id",
        station_id.alias("station_id"),
        _column_positions(F.col("line")).alias("layout"),
    )
    data_lines = numbered_lines.filter("line_no > 1").withColumn(
        "line_no", F.col("line_no") - 1
    )
    return join_lookup(data_lines, materialize(headers), ["file_id"], "line_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``ts`` and the seven variables, keeping ``layout``.

    Invalid values become null. The raw text of an invalid timestamp is preserved in ``bad_time``.
    """
    field_exprs = [
        f"trim(try_element_at(fields, layout.{name})) AS {name}"
        for name in ("time", *VARIABLES)
    ]
    raw_fields = lines.withColumn("fields", F.split("line", ",")).selectExpr(
        *LINE_COLUMNS, "layout", *field_exprs
    )
    return raw_fields.withColumn("ts", try_parse_timestamp(F.col("time"))).select(
        *LINE_COLUMNS,
        "ts",
        *(coerce_numeric(F.col(name)).alias(name) for name in MEASURES),
        narrow_code(coerce_numeric(F.col("weather_code"))).alias("weather_code"),
        "layout",
        F.when(F.isnull("ts"), F.col("time")).alias("bad_time"),
    )


def parse_typed_rows(lines: DataFrame) -> DataFrame:
    """Parse each line into ``ts`` and the seven variables. Invalid values become null."""
    return parse_lines(lines).drop("layout", "bad_time")


def find_files_with_invalid_timestamps(parsed: DataFrame) -> DataFrame:
    """Return files with missing or unparseable timestamps, with the first bad line, its value and the error count."""
    return (
        parsed.filter("ts IS NULL")
        .groupBy("file_id", "station_id")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by("bad_time", "line_no").alias("bad_time"),
            F.count("*").alias("n_bad_lines"),
        )
    )


def _column_positions(header: Column) -> Column:
    column_names = F.split(header, ",")

    def find_position(name: str) -> Column:
        return F.nullif(F.array_position(column_names, name), F.lit(0)).cast("int")

    time_position = F.coalesce(*map(find_position, TIME_COLUMN_NAMES), F.lit(1))
    return F.struct(
        time_position.alias("time"),
        *(find_position(name).alias(name) for name in VARIABLES),
    )
