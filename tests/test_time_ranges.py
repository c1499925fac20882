"""Tests for range partitioning readings by time from known row counts, as in a stream's first feature batch."""

from pyspark.sql import functions as F

from stationcast.operators import sequences
from stationcast.operators.row_features import with_window_features
from tests.support import assert_same_rows


def test_skewed_slice_is_split_evenly_and_ranges_are_time_ordered(spark, monkeypatch):
    monkeypatch.setattr(sequences, "RANGE_ROWS", 2_000)
    df = spark.range(20_000).selectExpr(
        "id % 1000 AS station_id", "least(id div 500, 8) AS _slice"
    )
    ranged_df, n_ranges = sequences.with_time_ranges(
        df, df.groupBy("_slice").agg(F.count("*").alias("n"))
    )
    range_stats = sorted(
        ranged_df.groupBy("_range")
        .agg(F.min("_slice"), F.max("_slice"), F.count("*"))
        .collect()
    )
    assert (
        len(range_stats) == n_ranges >= 10
        and max(n_rows for *_, n_rows in range_stats) < 2_600
    )
    assert all(
        earlier[2] <= later[1] for earlier, later in zip(range_stats, range_stats[1:])
    )


def test_incorrect_or_missing_slice_sizes_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sequences, "RANGE_ROWS", 50)
    readings_df = spark.range(900).selectExpr(
        "nullif(id % 3, 0) AS station_id",
        "timestamp_seconds(id * 3600) AS ts",
        "double(id % 17) AS temperature_2m",
    )
    expected = with_window_features(readings_df, ["temperature_2m"]).toArrow()
    sliced_df = readings_df.withColumn("_slice", F.expr("unix_seconds(ts) div 1000000"))
    for sizes in ([], [(0, 0), (2, 170)]):
        slice_sizes_df = spark.createDataFrame(sizes, "_slice bigint, n bigint")
        actual = with_window_features(
            sliced_df, ["temperature_2m"], slice_sizes=slice_sizes_df
        ).toArrow()
        assert_same_rows(actual, expected, tolerance=0)
