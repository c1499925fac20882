"""Ingest archive responses, CSV exports and raw observations into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.operators.cleaning import clean_readings, with_time_zone
from stationcast.operators.joins import join_lookup
from stationcast.operators.monitoring import missing_counts
from stationcast.operators.sequences import preview
from stationcast.sources import archive, csv_files, exports
from stationcast.sources.history import History
from stationcast.sources.reports import collect_records, write_report
from stationcast.sources.tables import read_stations
from stationcast.sources.workspace import materialize
from stationcast.tasks import run_concurrently
from stationcast.variables import READING_KEY, VARIABLES

_PREVIEW_ROWS = 5


def ingest_archive(
    spark: SparkSession,
    responses_path: str,
    output_dir: str,
    stations_path: str | None = None,
    strict: bool = False,
    by_year: bool = False,
) -> DataFrame:
    """Parse landed responses into cleaned hourly readings, and return the written table.

    Under ``output_dir``, writes the readings to ``parquet`` and ``csv``, rejected responses and their
    reasons to ``quarantine``, and a summary to ``report.json``. In ``strict`` mode, a length mismatch
    between a value array and its time array fails the job before any output is written.
    """
    parsed_df = archive.parse_and_materialize(
        archive.read_responses(spark, responses_path)
    )
    if strict:
        archive.check_lengths(parsed_df, strict=True)
    stations_df = read_stations(spark, stations_path)
    readings_df = exports.with_local_time(
        archive.extract_archive_readings(parsed_df), stations_df
    ).select(*READING_KEY, "local_time", *VARIABLES, "response_id", "landed_at")
    rejected_df = archive.select_response_statuses(parsed_df.filter("status != 'ok'"))
    written_df, _ = run_concurrently(
        lambda: exports.write_parquet(readings_df, f"{output_dir}/parquet", by_year),
        lambda: exports.write_parquet(rejected_df, f"{output_dir}/quarantine"),
    )
    missing_summary, preview_rows, _ = run_concurrently(
        lambda: collect_records(missing_counts(written_df))[0],
        lambda: collect_records(
            preview(written_df, "ts", _PREVIEW_ROWS).drop("ts", "landed_at")
        ),
        lambda: exports.write_csv(written_df, f"{output_dir}/csv"),
    )
    write_report(
        spark,
        f"{output_dir}/report.json",
        {"missing": missing_summary, "preview": preview_rows},
    )
    return written_df


def parse_and_quarantine_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse CSV export lines. Files with an invalid timestamp are excluded and listed in ``output_dir/quarantine``."""
    parsed_df = materialize(csv_files.parse_lines(lines_df))
    invalid_files_df = exports.write_parquet(
        csv_files.find_files_with_invalid_timestamps(parsed_df),
        f"{output_dir}/quarantine",
    )
    return join_lookup(
        parsed_df,
        invalid_files_df.select("file_id"),
        ["file_id"],
        "line_no",
        "left_anti",
    )


def ingest_csv_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Return ``ts`` and the seven variables for each line accepted by :func:`parse_and_quarantine_lines`."""
    return parse_and_quarantine_lines(lines_df, output_dir).drop("layout", "bad_time")


def ingest_csv_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest a directory of CSV exports into ``parquet`` and ``quarantine`` under ``output_dir``."""
    readings_df = ingest_csv_lines(
        csv_files.read_data_lines(spark, input_dir), output_dir
    )
    return exports.write_parquet(readings_df, f"{output_dir}/parquet")


def clean_history(
    history: History, output_dir: str, by_year: bool = False
) -> DataFrame:
    """Write a history's cleaned readings to ``output_dir/parquet``, and return the written table."""
    readings_df = history.readings()
    value_columns = readings_df.drop(*READING_KEY, "local_day").columns
    output_df = readings_df.select(*READING_KEY, "local_day", *value_columns)
    return exports.write_parquet(output_df, f"{output_dir}/parquet", by_year)


def export_history(
    history: History, output_dir: str, lines_per_file: int = exports.LINES_PER_FILE
) -> DataFrame:
    """Write each station's cleaned readings in timestamp order to ``output_dir/csv``, and read them back."""
    readings_df = with_time_zone(
        clean_readings(history.observations()), history.stations(), history.zone
    )
    exports.write_station_csv(readings_df, f"{output_dir}/csv", lines_per_file)
    return exports.read_station_csv(history.spark, f"{output_dir}/csv")
