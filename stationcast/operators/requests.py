"""Plan weather archive API calls without repeating successful requests."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Inclusive date range to backfill for every listed station.
BACKFILL_START_DATE = date(2000, 1, 1)
BACKFILL_END_DATE = date(2025, 9, 23)

# Deduplication key: requests that match on these columns are the same API call.
_API_CALL_KEY = (
    *("station_id", "latitude", "longitude", "start_date", "end_date", "hourly"),
    *("temperature_unit", "wind_speed_unit", "precipitation_unit", "tz"),
)


def pending_calls(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the API calls that have no successful response, with their failed attempt counts."""
    attempts = (
        responses.select("request_id", "response_id", "http_status")
        .distinct()
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_responses"),
            F.expr("count_if(http_status = 200) AS n_answers"),
        )
    )
    return (
        requests.join(attempts, "request_id", "left")
        .fillna(0, ["n_responses", "n_answers"])
        .groupBy(*_API_CALL_KEY)
        .agg(
            F.min("request_id").alias("request_id"),
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.sum("n_responses").alias("n_failed"),
            F.sum("n_answers").alias("n_answers"),
        )
        .filter("n_answers = 0")
        .select(
            *("request_id", "station_id", "start_date", "end_date"),
            *("n_requests", "first_requested_at", "n_failed"),
        )
    )


def backfill_ranges(
    stations: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    start_date: date = BACKFILL_START_DATE,
    end_date: date = BACKFILL_END_DATE,
) -> DataFrame:
    """Return the date ranges not covered by a successful request for each listed station.

    Only the longest request per start date is kept, so a station's window partition has at most one
    row per backfill day. Ranges are never exploded into individual days.
    """
    range_start = F.lit(start_date)
    range_end = F.lit(end_date)
    successful_ids = (
        responses.filter("http_status = 200").select("request_id").distinct()
    )
    covered_ranges = (
        requests.join(successful_ids, "request_id", "left_semi")
        .select(
            "station_id",
            F.greatest("start_date", range_start).alias("start"),
            F.least("end_date", range_end).alias("end"),
        )
        .filter("start <= end")
    )
    # Add a sentinel range just after the end date so that each station's trailing gap is detected.
    sentinel_date = F.date_add(range_end, 1)
    sentinels = stations.select(
        "station_id", sentinel_date.alias("start"), sentinel_date.alias("end")
    )
    preceding_window = (
        Window.partitionBy("station_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        covered_ranges.unionByName(sentinels)
        .groupBy("station_id", "start")
        .agg(F.max("end").alias("end"))
        .join(stations, "station_id", "left_semi")
        .select(
            "station_id",
            F.coalesce(
                F.date_add(F.max("end").over(preceding_window), 1), range_start
            ).alias("start_date"),
            F.date_sub("start", 1).alias("end_date"),
        )
        .filter("start_date <= end_date")
        .withColumn("n_days", F.datediff("end_date", "start_date") + 1)
    )
