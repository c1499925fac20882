"""Test helpers for writing small tables and comparing Spark results with expected results."""

import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stationcast.models.boosting import BoostingSettings
from stationcast.sources import filesystem
from stationcast.sources.tables import SCHEMAS

# Few estimators and a high learning rate, for tests that don't check the production settings' accuracy.
FAST_BOOSTING_SETTINGS = BoostingSettings(
    n_estimators=6, max_depth=5, learning_rate=0.5
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Absolute tolerances for columns derived from the approximate normal CDF.
_COLUMN_TOLERANCES = {
    **dict.fromkeys(["probability", "fair", "edge", "model_mean", "model_brier"], 3e-7),
    **dict.fromkeys(["size", "final_position", "traded"], 3e-3),
    "pnl_cents": 0.3,
}


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_before(path_part):
    """Raise ``Stopped`` just before writing a marker or report whose path contains ``path_part``."""
    original_write_text = filesystem.write_text

    def write_or_raise(spark, path, text):
        if path_part in path:
            raise Stopped(path)
        original_write_text(spark, path, text)

    with patch.object(filesystem, "write_text", write_or_raise):
        yield


@contextmanager
def stage_totals(spark):
    """Yield a dict that is populated on exit with ``rows_read`` and ``rows_shuffled`` for the block's Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    totals["rows_read"] = sum(stage.inputRecords() for stage in stages)
    totals["rows_shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


def mae(errors):
    return errors.abs().mean()


def rmse(errors):
    return math.sqrt(errors.pow(2).mean())


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_observation(station_id, ts, temperature=50.0, **overrides):
    """Build a fully populated observation, with ``loaded_at`` defaulting to 15 minutes after ``ts``."""
    return {
        "station_id": station_id,
        "ts": ts,
        "temperature_2m": temperature,
        "relative_humidity_2m": 60.0,
        "dew_point_2m": 30.0,
        "precipitation": 0.0,
        "wind_speed_10m": 5.0,
        "apparent_temperature": 48.0,
        "weather_code": 3,
        "loaded_at": ts + timedelta(minutes=15),
    } | overrides


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples, using the named table's declared schema."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **rows_by_table):
    """Write every declared table to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    sort_columns = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not field.type.num_fields
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        abs_tol = _COLUMN_TOLERANCES.get(name, tolerance)
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if not _is_close(actual_value, expected_value, abs_tol):
                raise AssertionError(
                    f"{name} should be {expected_value} in {actual.slice(i, 1).to_pylist()}"
                )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected
