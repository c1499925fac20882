"""Parse raw weather archive responses: JSON payloads with a time axis and one array per variable."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.numbers import narrow_code
from stationcast.operators.cleaning import drop_incomplete, fill_missing
from stationcast.operators.sequences import latest_per_key
from stationcast.sources.formats import detect_format
from stationcast.sources.tables import SCHEMAS, typed_columns
from stationcast.sources.workspace import materialize
from stationcast.tasks import task_count
from stationcast.variables import VARIABLES

PAYLOAD_SCHEMA = f"""
    latitude double, longitude double, elevation double, utc_offset_s int,
    start_s bigint, end_s bigint, step_s bigint, {typed_columns(VARIABLES, "array<double>")}"""

RESPONSE_STATUS_SCHEMA = """
    response_id bigint, station_id bigint, landed_at timestamp, http_status int, status string,
    payload string"""

# Deduplication order: when responses cover the same timestamp, the latest by these columns is kept.
RESPONSE_ORDER = ("landed_at", "response_id")

_TIMESTAMPS_PER_CHUNK = 2**20
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read raw responses from Parquet or JSON Lines files with the declared schema."""
    reader = spark.read.schema(SCHEMAS["archive_responses"]).option("mode", "FAILFAST")
    return (
        reader.option("timeZone", "UTC").format(detect_format(spark, path)).load(path)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed payload fields, the time axis length ``n_instants`` and a ``status``. Duplicates are kept.

    The status is the first match among http_error, unreadable, bad_axis, length_mismatch and ok.
    """
    # The JSON parser stops after the first value. Wrap the payload so trailing text fails the parse.
    wrapped_payload = F.concat(
        F.lit('{"body":'), F.col("payload"), F.lit(',"whole":true}')
    )
    envelope = F.from_json(
        F.when(F.col("http_status") == 200, wrapped_payload),
        f"body struct<{PAYLOAD_SCHEMA}>, whole boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    lengths_match = reduce(
        and_, (F.array_size(name).eqNullSafe(F.col("n_instants")) for name in VARIABLES)
    )
    status = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(F.isnull("body"), "unreadable")
        .when(F.isnull("n_instants"), "bad_axis")
        .when(~lengths_match, "length_mismatch")
        .otherwise("ok")
    )
    return (
        # The generator blocks predicate pushdown, which would re-parse the payload for each filter.
        responses.select("*", F.inline(F.array(envelope)))
        .withColumn("body", F.expr("if(whole AND corrupt IS NULL, body, NULL)"))
        .select(*responses.columns, "body", "body.*")
        .withColumn("n_instants", _axis_length())
        .withColumn("status", status)
        .drop("body")
    )


def parse_and_materialize(responses: DataFrame) -> DataFrame:
    """Parse responses and materialize them for reuse. Only rejected responses keep their payload."""
    return materialize(
        parse_responses(responses).withColumn("payload", _rejected_payload())
    )


def select_response_metadata(parsed: DataFrame) -> DataFrame:
    """Return one row per response with its status, location and time axis."""
    return parsed.select(
        *("response_id", "station_id", "status"),
        *("latitude", "longitude", "elevation", "utc_offset_s"),
        F.timestamp_seconds("start_s").alias("start_ts"),
        F.timestamp_seconds("end_s").alias("end_ts"),
        "step_s",
        "n_instants",
    ).distinct()


def select_response_statuses(parsed: DataFrame) -> DataFrame:
    """Return one row per response with its ``status``. Rejected responses keep their payload for inspection."""
    statuses = parsed.select(
        "response_id",
        "station_id",
        "landed_at",
        "http_status",
        "status",
        _rejected_payload(),
    )
    return statuses.distinct()


def find_length_violations(parsed: DataFrame) -> DataFrame:
    """Return variables whose array is missing or has the wrong length, for responses with a valid time axis."""
    lengths = [F.array_size(name).cast("long").alias(name) for name in VARIABLES]
    id_columns = ["response_id", "station_id", "expected_length"]
    return (
        parsed.filter("status = 'length_mismatch'")
        .withColumnRenamed("n_instants", "expected_length")
        .select(*id_columns, *lengths)
        .distinct()
        .unpivot(id_columns, list(VARIABLES), "variable", "actual_length")
        .filter("actual_length IS DISTINCT FROM expected_length")
        .select(
            "response_id", "variable", "station_id", "expected_length", "actual_length"
        )
    )


def check_lengths(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return the array length violations. In ``strict`` mode, raise ``ValueError`` on the first one instead."""
    violations = find_length_violations(parsed)
    if strict and (violation := violations.orderBy("response_id", "variable").first()):
        raise ValueError(
            f"Response {violation.response_id}: {violation.variable} has length {violation.actual_length},"
            f" but the time axis has length {violation.expected_length}"
        )
    return violations


def explode_time_axis(parsed: DataFrame) -> DataFrame:
    """Return one row per timestamp ``ts`` on each response's time axis, regardless of its array contents.

    The axis is first split into chunks that are repartitioned and exploded separately, so it can be any length.
    """
    last_in_chunk = f"least(first + {_TIMESTAMPS_PER_CHUNK}, n_instants) - 1"
    return (
        parsed.filter("n_instants > 0")
        .select("response_id", "station_id", "start_s", "step_s", "n_instants")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(0, n_instants - 1, {_TIMESTAMPS_PER_CHUNK})) AS first",
        )
        .repartition(task_count(parsed.sparkSession), "response_id", "first")
        .selectExpr("*", f"explode(sequence(first, {last_in_chunk})) AS position")
        .selectExpr(
            "response_id",
            "station_id",
            "timestamp_seconds(start_s + position * step_s) AS ts",
        )
    )


def arrays_to_rows(parsed: DataFrame) -> DataFrame:
    """Explode each valid response's arrays into one row per timestamp, preserving missing values."""
    elements = F.posexplode(F.arrays_zip(*VARIABLES)).alias("position", "values")
    return (
        parsed.filter("status = 'ok'")
        .select("station_id", "start_s", "step_s", "response_id", "landed_at", elements)
        .selectExpr(
            "station_id",
            "timestamp_seconds(start_s + position * step_s) AS ts",
            "values.*",
            "response_id",
            "landed_at",
        )
        .withColumn("weather_code", narrow_code(F.col("weather_code")))
    )


def extract_archive_readings(parsed: DataFrame) -> DataFrame:
    """Return one cleaned row per station and timestamp, from the latest response with a complete reading."""
    complete_readings = drop_incomplete(fill_missing(arrays_to_rows(parsed)))
    return latest_per_key(complete_readings, ["ts", "station_id"], RESPONSE_ORDER)


def _rejected_payload() -> Column:
    return F.expr("if(status = 'ok', NULL, payload) AS payload")


def _axis_length() -> Column:
    length_sql = "if(end_s <= start_s, 0, (end_s - start_s - 1) div step_s + 1)"
    return F.expr(f"if(step_s > 0, {length_sql}, NULL)")
