"""Queries on archive API requests, raw responses and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs import history_import, ingest
from stationcast.jobs.archive_merge import MergedHistory
from stationcast.operators import requests
from stationcast.plans.catalog import Catalog
from stationcast.sources import archive, csv_files, exports, lineage
from stationcast.sources.history import History
from stationcast.sources.tables import read_table
from stationcast.sources.workspace import scratch_path
from stationcast.variables import DEFAULT_ZONE


def archive_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending archive requests, excluding successful ones to avoid refetching them."""
    catalog = Catalog(spark, data_dir)
    return requests.pending_calls(
        catalog.table("archive_requests"), catalog.table("archive_responses")
    )


def backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in each station's backfill period that no successful request covers."""
    catalog = Catalog(spark, data_dir)
    return requests.backfill_ranges(
        catalog.table("stations"),
        catalog.table("archive_requests"),
        catalog.table("archive_responses"),
    )


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, time axis and validation status of each archive response."""
    return archive.select_response_metadata(_load_parsed_responses(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected and actual lengths of arrays that do not match their response's time axis."""
    return archive.check_lengths(_load_parsed_responses(spark, data_dir))


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response's time axis into one row per timestamp."""
    return archive.explode_time_axis(_load_parsed_responses(spark, data_dir))


def arrays_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into rows without resolving missing values or overlaps."""
    return archive.arrays_to_rows(_load_parsed_responses(spark, data_dir)).distinct()


def ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean archive responses, then write the hourly rows as Parquet and CSV."""
    catalog = Catalog(spark, data_dir)
    output_path = scratch_path(spark, "ingest")
    return ingest.ingest_archive(
        spark, catalog.path("archive_responses"), output_path, catalog.path("stations")
    )


def upsert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archive responses into the stored history and return the result."""
    catalog = Catalog(spark, data_dir)
    history = MergedHistory(spark, scratch_path(spark, "history"))
    history.start_from(catalog.table("observations"))
    history.merge(catalog.table("archive_responses"))
    return history.read()


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate, superseded and incomplete readings, then write and return the cleaned history."""
    return ingest.clean_history(
        History.in_folder(spark, data_dir), scratch_path(spark, "clean")
    )


def store_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned history as Parquet, partitioned by year for partition pruning, and return it."""
    output_path = scratch_path(spark, "years")
    return ingest.clean_history(
        History.in_folder(spark, data_dir), output_path, by_year=True
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports with varying headers, mixed UTC offsets and malformed values into one typed table."""
    lines_df = csv_files.extract_data_lines(read_table(spark, data_dir, "csv_files"))
    return ingest.ingest_csv_lines(lines_df, scratch_path(spark, "scan"))


def import_history(
    spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Merge observations and all CSV exports into one stored series per station, reporting conflicts."""
    catalog = Catalog(spark, data_dir)
    output_path = scratch_path(spark, "import")
    lines_df = csv_files.extract_data_lines(catalog.table("csv_files"))
    return history_import.import_history(
        lines_df, [catalog.history()], output_path, catalog.table("stations"), zone
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined CSV exports, each with its first invalid timestamp."""
    lines_df = csv_files.extract_data_lines(read_table(spark, data_dir, "csv_files"))
    return csv_files.find_files_with_invalid_timestamps(csv_files.parse_lines(lines_df))


def flat_csv_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stations' cleaned history as one CSV dataset and read it back with the model jobs' reader."""
    catalog = Catalog(spark, data_dir)
    csv_path = scratch_path(spark, "history") + ".csv"
    exports.write_csv(
        exports.with_local_time(catalog.readings(), catalog.table("stations")), csv_path
    )
    return History(spark, csv_path).observations()


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's cleaned history as time-ordered CSV and read it back."""
    return ingest.export_history(
        History.in_folder(spark, data_dir), scratch_path(spark, "export")
    )


def data_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an MD5 digest of each input file and identify duplicate files."""
    return lineage.fingerprint_texts(read_table(spark, data_dir, "csv_files"))


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.parse_responses(read_table(spark, data_dir, "archive_responses"))
