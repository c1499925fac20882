"""Load historical readings from CSV or Parquet files for the model jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.numbers import coerce_numeric, narrow_code
from stationcast.functions.times import parse_timestamp, ntz_to_utc_timestamp
from stationcast.operators.cleaning import (
    clean_in_slices,
    clean_readings,
    mark_complete,
    existing_columns,
    with_local_day,
)
from stationcast.operators.daily import summarize_days
from stationcast.operators.joins import (
    join_lookup,
    estimate_size_bytes,
    fits_broadcast,
    prefilter_by_keys,
)
from stationcast.session import configure_task_sizes
from stationcast.sources.formats import detect_format
from stationcast.sources.tables import read_stations, table_path
from stationcast.sources.workspace import materialize
from stationcast.variables import DEFAULT_ZONE, TIME_COLUMN_NAMES, VARIABLES

# Default station ID for a single-station history that has no station_id.
UNNAMED_STATION = 0

_OPTIONAL_COLUMNS = ("station_id", *VARIABLES, "loaded_at")


@dataclass(frozen=True)
class History:
    """Reader for historical readings and the stations table that provides their time zones.

    ``path`` is a Parquet or CSV file or folder. Each file's columns are matched by name and cast to the
    ``observations`` schema. Timestamps come from ``time_column`` if set, otherwise from ``ts``, ``date``,
    ``time`` or the first column. All other columns are optional: a variable missing from every file is
    omitted without dropping any readings. ``zone`` is the time zone for stations missing from the
    stations table, or for all stations if no table is given.

    Readings before ``since`` are filtered at scan time. Scoring needs only a station's last 30 readings
    or 8 days, so a recent cutoff lets it skip most of a long history.
    """

    spark: SparkSession
    path: str
    stations_path: str | None = None
    time_column: str | None = None
    since: datetime | None = None
    zone: str = DEFAULT_ZONE

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "History":
        """Create a history from the ``observations`` and ``stations`` tables in ``data_dir``."""
        return cls(
            spark,
            table_path(data_dir, "observations"),
            table_path(data_dir, "stations"),
        )

    def stations(self) -> DataFrame | None:
        """Return the stations table, or ``None`` if no path is configured."""
        return read_stations(self.spark, self.stations_path)

    def observations(self) -> DataFrame:
        """Return all versions of every reading. Invalid values become null, and an invalid timestamp fails the job."""
        time_names = (
            [self.time_column] if self.time_column else ["ts", *TIME_COLUMN_NAMES]
        )
        if detect_format(self.spark, self.path) == "csv":
            raw_df = _read_csv_columns(
                self.spark, self.path, time_names, else_first=not self.time_column
            )
        else:
            raw_df = self.spark.read.parquet(self.path, mergeSchema=True)
            configure_task_sizes(self.spark, estimate_size_bytes(raw_df))
        time_columns = existing_columns(raw_df, time_names) or [
            self.time_column or raw_df.columns[0]
        ]
        ts = F.coalesce(*(_parse_time_column(raw_df, name) for name in time_columns))
        if self.since is not None:
            raw_df = raw_df.where(ts >= self.since)
            if "year" in raw_df.columns:
                raw_df = raw_df.where(F.col("year") >= self.since.astimezone(UTC).year)
        station_id = (
            F.col("station_id") if "station_id" in raw_df.columns else F.lit(None)
        )
        return raw_df.select(
            F.coalesce(station_id.cast("long"), F.lit(UNNAMED_STATION)).alias(
                "station_id"
            ),
            F.coalesce(
                ts, F.raise_error("The history has a reading without a time")
            ).alias("ts"),
            *(
                _parse_variable_column(raw_df, name)
                for name in existing_columns(raw_df)
            ),
            *(
                _parse_time_column(raw_df, name).alias(name)
                for name in existing_columns(raw_df, ["loaded_at"])
            ),
        )

    def readings(self, needed_by: DataFrame | None = None) -> DataFrame:
        """Return cleaned readings with ``local_day``. Stations not in ``needed_by`` may be filtered out."""
        observations = self.observations()
        if needed_by is not None:
            observations = prefilter_by_keys(observations, needed_by, ["station_id"])
        return with_local_day(clean_readings(observations), self.stations(), self.zone)

    def readings_from(self, start_times: DataFrame) -> DataFrame:
        """Return :meth:`readings` for each station in ``start_times``, at or after that station's ``start``."""
        recent = (
            join_lookup(self.observations(), start_times, ["station_id"], "ts")
            .where("ts >= start")
            .drop("start")
        )
        return with_local_day(clean_readings(recent), self.stations(), self.zone)

    def sliced_readings(
        self, columns: Sequence[str] = ("local_day", *VARIABLES)
    ) -> DataFrame:
        """Return the key and ``columns`` of :meth:`readings`, partitioned so lags need no second shuffle."""
        observations = self.observations()
        if "local_day" in columns:
            observations = with_local_day(observations, self.stations(), self.zone)
        return clean_in_slices(observations, existing_columns(observations, columns))

    def days(self, needed_by: DataFrame | None = None) -> DataFrame:
        """Return daily aggregates for each local day that has readings."""
        return summarize_days(self.readings(needed_by))

    def last_days(self, n_days: int) -> DataFrame:
        """Return :meth:`days` for the ``n_days`` calendar days ending on each station's latest date."""
        # Two days of padding cover any change in a station's UTC offset.
        start_times = self._recent_starts(timedelta(days=n_days + 2))
        daily = (
            self.days()
            if start_times is None
            else summarize_days(self.readings_from(start_times))
        )
        age_days = F.datediff(
            F.max("local_day").over(Window.partitionBy("station_id")), "local_day"
        )
        return (
            daily.withColumn("_age", age_days)
            .where(F.col("_age") < n_days)
            .drop("_age")
        )

    def _recent_starts(self, lookback: timedelta) -> DataFrame | None:
        """Return a ``start`` per station that covers all cleaned readings within ``lookback`` of its latest one.

        This costs two extra scans. Returns ``None`` when that is not worthwhile: for CSV input, or
        if the result is too large to broadcast.
        """
        if detect_format(self.spark, self.path) == "csv":
            return None
        complete = mark_complete(self.observations()).where("complete")
        bounds = materialize(
            complete.groupBy("station_id").agg(
                F.min("ts").alias("oldest"), F.max("ts").alias("newest")
            )
        )
        if not fits_broadcast(bounds):
            return None
        # A revision may have invalidated the latest complete reading. If so, keep that station's full history.
        latest = self.readings_from(
            bounds.selectExpr("station_id", "newest AS start")
        ).select("station_id", "ts")
        start = F.coalesce(F.col("ts") - lookback, "oldest").alias("start")
        return materialize(
            bounds.join(latest, "station_id", "left").select("station_id", start)
        )


def _read_csv_columns(
    spark: SparkSession, path: str, time_names: Sequence[str], else_first: bool
) -> DataFrame:
    """Read the time column and any optional columns as strings, resolving positions from each file's header."""
    lines = (
        spark.read.text(path)
        .withColumn("file", F.col("_metadata.file_path"))
        .where("trim(value) != ''")
    )
    first_splits = lines.where("_metadata.file_block_start = 0").withColumn(
        "at", F.monotonically_increasing_id()
    )
    headers = materialize(
        first_splits.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    )
    max_fields = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1

    def with_fields(df: DataFrame, line_column: str) -> DataFrame:
        record = F.from_csv(
            line_column,
            ", ".join(f"_{i} string" for i in range(max_fields)),
            {"escape": '"'},
        )
        # The generator blocks predicate pushdown, which would re-parse the line for each filter.
        parsed = df.select("*", F.inline(F.array(record)))
        return parsed.withColumn(
            "fields", F.array(*(F.trim(f"_{i}") for i in range(max_fields)))
        )

    def find_position(name: str) -> Column:
        return F.nullif(F.array_position("fields", name), F.lit(0)).cast("int")

    positions = {name: find_position(name) for name in _OPTIONAL_COLUMNS}
    positions[time_names[0]] = F.coalesce(
        *map(find_position, time_names), F.lit(1 if else_first else None)
    )
    layouts = with_fields(headers, "header").select(
        "file", "header", F.array(*positions.values()).alias("places")
    )
    file_counts = layouts.agg(
        *(F.count(F.col("places")[i]) for i in range(len(positions)))
    ).first()
    columns = {
        name: F.try_element_at("fields", F.col("places")[i])
        for i, name in enumerate(positions)
        if file_counts[i] or name == time_names[0]
    }
    data_lines = join_lookup(lines, layouts, ["file"], "value").where("value != header")
    partition_columns = [
        name
        for name in existing_columns(lines, ["station_id", "year"])
        if name not in columns
    ]
    return with_fields(data_lines, "value").select(
        *partition_columns, *(col.alias(name) for name, col in columns.items())
    )


def _parse_time_column(df: DataFrame, name: str) -> Column:
    value = df[f"`{name}`"]
    match dict(df.dtypes)[name]:
        case "timestamp":
            return value
        case "timestamp_ntz" | "date":
            return ntz_to_utc_timestamp(value.cast("timestamp_ntz"))
        case "bigint" if name not in _OPTIONAL_COLUMNS:
            # Spark reads the nanosecond timestamps written by pandas as bigint.
            return F.timestamp_micros(F.call_function("div", value, F.lit(1000)))
    return F.when(value.isNotNull(), parse_timestamp(F.trim(value.cast("string"))))


def _parse_variable_column(df: DataFrame, name: str) -> Column:
    dtype, value = dict(df.dtypes)[name], F.col(name)
    if dtype == ("smallint" if name == "weather_code" else "double"):
        # Even a no-op alias can prevent two branches of a plan from reusing the same scan.
        return value
    number = (
        coerce_numeric(F.trim(value)) if dtype == "string" else value.cast("double")
    )
    return (narrow_code(number) if name == "weather_code" else number).alias(name)
