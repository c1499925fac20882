"""Sidecar files for job output: JSON reports and name lists."""

import json
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from stationcast.sources import filesystem
from stationcast.sources.exports import write_parquet

_log = logging.getLogger(__name__)


def collect_records(summary: DataFrame) -> list[dict]:
    """Collect rows to the driver as dicts. Use only for summaries of bounded size, such as per-split metrics."""
    return [row.asDict(recursive=True) for row in summary.collect()]


def write_report(spark: SparkSession, path: str, report: dict | list) -> None:
    """Write a report as JSON and log it."""
    text = json.dumps(report, indent=2, default=str)
    filesystem.write_text(spark, path, text + "\n")
    _log.info("Wrote %s:\n%s", path, text)


def write_predictions_with_report(
    predictions: DataFrame,
    output_dir: str,
    group_columns: Sequence[str],
    metrics: Sequence[Column],
) -> DataFrame:
    """Write ``predictions`` and a ``report.json`` of per-group ``metrics`` to ``output_dir``.

    The metrics are collected to the driver, so ``group_columns`` should have low cardinality.
    """
    saved_predictions = write_parquet(predictions, f"{output_dir}/predictions")
    group_metrics = collect_records(
        saved_predictions.groupBy(*group_columns).agg(*metrics)
    )
    group_metrics.sort(key=lambda record: [record[name] for name in group_columns])
    write_report(predictions.sparkSession, f"{output_dir}/report.json", group_metrics)
    return saved_predictions


def write_names(spark: SparkSession, path: str, names: Iterable[str]) -> None:
    """Write names in order, one per line, without a header."""
    filesystem.write_text(spark, path, "".join(f"{name}\n" for name in names))


def read_names(spark: SparkSession, path: str) -> list[str]:
    """Read names in order. The file may be edited by hand, so names are trimmed and blank lines skipped."""
    return list(
        filter(None, map(str.strip, filesystem.read_text(spark, path).splitlines()))
    )
