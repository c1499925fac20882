"""Schemas and readers for the input tables. All timestamps are in UTC."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.operators.joins import estimate_size_bytes
from stationcast.session import configure_task_sizes
from stationcast.variables import FORECAST_VALUES, MEASURES


def typed_columns(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


VARIABLE_COLUMNS = f"{typed_columns(MEASURES, 'double')}, weather_code smallint"

SCHEMAS = {
    "stations": """
        station_id bigint, station_name string, latitude double, longitude double,
        elevation double, tz string, hub_id bigint, load_weight double""",
    "observations": f"station_id bigint, ts timestamp, {VARIABLE_COLUMNS}, loaded_at timestamp",
    "archive_requests": """
        request_id bigint, station_id bigint, latitude double, longitude double, start_date date,
        end_date date, hourly array<string>, temperature_unit string, wind_speed_unit string,
        precipitation_unit string, tz string, requested_at timestamp""",
    "archive_responses": """
        response_id bigint, request_id bigint, station_id bigint, landed_at timestamp,
        http_status int, payload string""",
    "csv_files": "file_id bigint, station_id bigint, file_name string, file_text string",
    "nwp_forecasts": f"""
        station_id bigint, provider string, issued_at timestamp, available_at timestamp,
        target_day date, {typed_columns(FORECAST_VALUES, "double")}""",
    "range_markets": """
        market_id bigint, ladder_id bigint, station_id bigint, target_day date, low_f int,
        high_f int, title string, opens_at timestamp, closes_at timestamp""",
    "market_quotes": """
        quote_id bigint, market_id bigint, quoted_at timestamp, yes_bid int, yes_ask int""",
    "trade_fills": """
        fill_id bigint, book_id bigint, market_id bigint, filled_at timestamp, side string,
        quantity int, price_cents int, fee_cents int""",
    "hub_prices": """
        hub_id bigint, trade_day date, close_price double, storage_report boolean,
        published_at timestamp""",
    "holidays": "holiday_date date, holiday_name string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``. It may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` from ``data_dir`` and tune the session's partition sizes for it."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    configure_task_sizes(spark, estimate_size_bytes(df))
    return df


def read_stations(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the stations table if a path is given. Without one, all stations use the default time zone."""
    return spark.read.schema(SCHEMAS["stations"]).parquet(path) if path else None


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as metrics. Uses Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
