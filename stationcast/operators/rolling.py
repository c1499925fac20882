"""Lags and rolling statistics of readings.

Lags and window frames are row-based rather than time-based, so they span gaps in a series. The
``observation_gaps`` query lists those gaps.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stationcast.operators.sequences import time_ordered_window
from stationcast.tasks import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class LookbackSpec:
    """Lag offsets, frame sizes and rolling statistics to compute. Frames end at the current row."""

    lags: tuple[int, ...] = (1, 2, 3, 7)
    frames: tuple[int, ...] = (7, 14, 30)
    statistics: tuple[str, ...] = ("roll", "std")

    def __post_init__(self) -> None:
        if min(self.lags, default=1) < 1 or min(self.frames, default=2) < 2:
            raise ValueError("A lag must be at least 1 and a frame at least 2 rows")

    @property
    def depth(self) -> int:
        """Number of preceding rows needed to compute a row's features."""
        return max((*self.lags, *(size - 1 for size in self.frames)), default=0)

    def names(self, measure: str) -> list[str]:
        """Return the feature column names for a measure, in output order."""
        lag_names = [f"{measure}_lag{lag}" for lag in self.lags]
        rolling_names = [
            f"{measure}_{stat}{size}"
            for size in self.frames
            for stat in self.statistics
        ]
        return lag_names + rolling_names


DEFAULT_LOOKBACK = LookbackSpec()


def add_lag_rolling_features(
    df: DataFrame,
    series_keys: Sequence[str],
    measures: Sequence[str],
    lookback: LookbackSpec,
) -> DataFrame:
    """Add ``lookback.names(measure)`` for each measure: lags, rolling means and sample standard deviations.

    A statistic is null unless its frame is full and has no nulls. Spark recomputes a sliding frame
    for every row, which is fine for one measure. For all six, vectorized arithmetic on Arrow
    batches is about three times as fast.
    """
    if len(measures) > 1 and lookback.frames:
        return _add_features_with_arrow(
            with_series_row_number(df, series_keys), measures, lookback
        )
    window = time_ordered_window(series_keys)
    columns = {}
    for measure in measures:
        columns.update(
            zip(lookback.names(measure), _window_columns(measure, window, lookback))
        )
    return df.withColumns(columns)


def with_series_row_number(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Sort each series by time within a single partition and add its 1-based row number as ``_row``."""
    numbered = df.withColumn(
        "_row", F.row_number().over(time_ordered_window(series_keys))
    )
    return numbered.sortWithinPartitions(*series_keys, "ts")


def compute_batch_features(
    batches: Iterator[pa.RecordBatch], measures: Sequence[str], lookback: LookbackSpec
) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Yield each batch of a :func:`with_series_row_number` partition with its features. NaN represents null."""
    history = {measure: np.full(lookback.depth, np.nan) for measure in measures}
    for batch in batches:
        features = {}
        row_numbers = batch["_row"].to_numpy()
        for measure in measures:
            values = np.append(
                history[measure], batch[measure].to_numpy(zero_copy_only=False)
            )
            history[measure] = values[batch.num_rows :]
            features.update(
                zip(
                    lookback.names(measure),
                    _compute_feature_arrays(values, row_numbers, lookback),
                )
            )
        yield batch, features


def _window_columns(
    measure: str, window: WindowSpec, lookback: LookbackSpec
) -> Iterator[Column]:
    for lag in lookback.lags:
        yield F.lag(measure, lag).over(window)
    for size in lookback.frames:
        frame = window.rowsBetween(1 - size, 0)
        is_frame_full = F.count(measure).over(frame) == size
        for stat in lookback.statistics:
            yield F.when(
                is_frame_full,
                (F.avg if stat == "roll" else F.stddev_samp)(measure).over(frame),
            )


def _add_features_with_arrow(
    sorted_df: DataFrame, measures: Sequence[str], lookback: LookbackSpec
) -> DataFrame:
    feature_names = [name for measure in measures for name in lookback.names(measure)]
    schema = StructType(
        [
            *sorted_df.schema,
            *(StructField(name, DoubleType()) for name in feature_names),
        ]
    )
    output_names = schema.names

    def append_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in compute_batch_features(batches, measures, lookback):
            columns = [
                pa.array(values, from_pandas=True) for values in features.values()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], output_names)

    return sorted_df.mapInArrow(append_features, schema).drop("_row")


def _compute_feature_arrays(
    values: np.ndarray, row_numbers: np.ndarray, lookback: LookbackSpec
) -> Iterator[np.ndarray]:
    """Yield a batch's feature arrays. ``values`` holds the ``lookback.depth`` preceding rows, then the batch."""

    def shift(lag: int) -> np.ndarray:
        return values[lookback.depth - lag : len(values) - lag]

    def mask_before_row(min_row: int, result: np.ndarray) -> np.ndarray:
        return np.where(row_numbers < min_row, np.nan, result)

    for lag in lookback.lags:
        yield mask_before_row(lag + 1, shift(lag))
    for size in lookback.frames:
        # Subtract the current value so that a stuck sensor has a standard deviation of exactly 0.
        offsets = [shift(lag) - shift(0) for lag in range(size)]
        mean_offset = sum(offsets) / size
        for stat in lookback.statistics:
            if stat == "roll":
                yield mask_before_row(size, shift(0) + mean_offset)
            else:
                sum_squares = sum(np.square(offset - mean_offset) for offset in offsets)
                yield mask_before_row(size, np.sqrt(sum_squares / (size - 1)))
