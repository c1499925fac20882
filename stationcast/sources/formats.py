"""Detect input file formats from file extensions."""

from pyspark.sql import SparkSession

from stationcast.sources import filesystem

_FORMAT_OF_EXTENSION = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
}


def detect_format(spark: SparkSession, path: str) -> str:
    """Infer the format from the path's extension, falling back to the first data file under it.

    A trailing compression extension is allowed. Defaults to Parquet if no extension is recognized.
    """
    return (
        _format_from_extension(path)
        or _format_from_extension(filesystem.find_first_data_file(spark, path))
        or "parquet"
    )


def _format_from_extension(path: str) -> str | None:
    extensions = filesystem.base_name(path).lower().split(".")[1:]
    formats = (
        _FORMAT_OF_EXTENSION[ext]
        for ext in reversed(extensions)
        if ext in _FORMAT_OF_EXTENSION
    )
    return next(formats, None)
