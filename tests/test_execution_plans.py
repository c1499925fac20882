"""Tests for the physical plan properties that the library relies on to scale."""

import re
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stationcast.jobs.ingest import clean_history
from stationcast.operators import sequences
from stationcast.operators.execution import fill_slippage
from stationcast.operators.joins import join_lookup
from stationcast.operators.pricing import normal_probabilities
from stationcast.operators.slots import temperature_windows
from stationcast.plans import (
    climate,
    features,
    forecasts,
    ingest,
    markets,
    quality,
    validation,
)
from stationcast.sources.history import History
from tests.support import make_observation, utc, write_tables


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffles(df):
    """Return the shuffle Exchange nodes of a plan built with adaptive query execution disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [node for node in nodes if node.nodeName() == "Exchange"]


def rows_shuffled(df):
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_shuffles(df)
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query",
    [
        climate.heat_cold_waves,
        features.lags_rolls_with_nulls,
        forecasts.error_in_extremes,
        forecasts.mos_regression,
        markets.market_features,
        markets.probability_edge,
        quality.daily_as_known,
        quality.observation_gaps,
        validation.grouped_split,
        validation.persistence_rolling_cv,
    ],
)
def test_scans_observations_once_without_python_udfs_or_cross_joins(
    spark, tiny_dir, set_option, query
):
    set_option("spark.sql.maxMetadataStringLength", "1000")
    plan = get_final_plan(query(spark, tiny_dir))
    assert len(re.findall(r"FileScan .*observations\.parquet", plan)) == 1
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", plan)


def test_partial_deduplication_and_column_pruning_precede_first_shuffle(
    spark, tiny_dir
):
    pre_shuffle_plan = get_final_plan(climate.degree_days(spark, tiny_dir)).split(
        "hashpartitioning(ts#"
    )[1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "precipitation" not in pre_shuffle_plan


def test_grouped_split_aggregates_days_once(spark, tiny_dir):
    plan = get_final_plan(validation.grouped_split(spark, tiny_dir))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(local_day#\d+, \d+\).*\n.*HashAggregate",
                plan,
            )
        )
        == 1
    )


def test_json_payload_is_parsed_once(spark, tiny_dir):
    assert (
        get_final_plan(ingest.arrays_to_rows(spark, tiny_dir)).count("from_json(") == 1
    )


def test_since_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, tiny_dir, tmp_path, set_option
):
    set_option("spark.sql.maxMetadataStringLength", "1000")
    stored_df = clean_history(
        History.in_folder(spark, tiny_dir), str(tmp_path), by_year=True
    )
    recent_df = History(
        spark, str(tmp_path / "parquet"), since=utc("2025-11-01")
    ).readings()
    assert (
        recent_df.count()
        == stored_df.filter(F.col("ts") >= utc("2025-11-01")).count()
        > 0
    )
    assert re.search(
        r"PartitionFilters: .*>= 2025.* PushedFilters: .*GreaterThanOrEqual\(ts",
        get_final_plan(recent_df),
    )


def test_single_station_is_distributed_across_partitions(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_observation(1, utc("2020-01-01") + timedelta(hours=2 * i))
        for i in range(20_000)
    ]
    data_dir = write_tables(tmp_path, observations=rows)
    assert (
        largest_partition_fraction(features.lags_rolls_with_nulls(spark, data_dir))
        < 0.4
    )


def test_lookup_above_broadcast_threshold_uses_salted_join(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    df = spark.range(50_000).selectExpr("id", "7L AS key")
    lookup_df = spark.range(1_000).toDF("key")
    assert "Broadcast" in get_final_plan(join_lookup(df, lookup_df, ["key"], "id"))
    set_option("spark.sql.autoBroadcastJoinThreshold", "1000")
    salted_df = join_lookup(df, lookup_df, ["key"], "id")
    assert re.search(
        r"(SortMerge|ShuffledHash)Join \[[^]]*_salt", get_final_plan(salted_df)
    )
    assert salted_df.count() == 50_000 and largest_partition_fraction(salted_df) < 0.4


def test_salted_join_replicates_only_hot_lookup_keys(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    joined_df = join_lookup(df, spark.range(30_000).toDF("key"), ["key"], "id")
    assert joined_df.toArrow().num_rows == 30_000
    node = joined_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().last()
    assert 30_000 < node.metrics().apply("shuffleRecordsWritten").value() < 30_100


def test_single_day_market_pricing_is_distributed_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    day_expr = "DATE '2024-07-01' AS target_day"
    markets_df = spark.range(20_000).selectExpr(
        "id AS market_id",
        "id div 19000 AS station_id",
        day_expr,
        "70 AS low_f",
        "75 AS high_f",
    )
    moments_df = spark.range(2).selectExpr(
        "id AS station_id", day_expr, "'a' AS provider", "72D AS mu", "2D AS sigma"
    )
    priced_df = normal_probabilities(markets_df, moments_df)
    assert priced_df.count() == 20_000 and largest_partition_fraction(priced_df) < 0.5


def test_slippage_for_skewed_fills_and_quotes_is_distributed_across_partitions(
    spark, set_option, monkeypatch
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(sequences, "SECTION_ROWS", 256)
    df = spark.range(20_000).selectExpr(
        "id", "1L AS market_id", "timestamp_seconds(id % 2) AS at"
    )
    fills_df = df.selectExpr(
        *(
            "id AS fill_id",
            "1L AS book_id",
            "market_id",
            "at AS filled_at",
            "'yes' AS side",
        ),
        *("1 AS quantity", "50 AS price_cents", "0 AS fee_cents"),
    )
    quotes_df = df.selectExpr(
        "id AS quote_id",
        "market_id",
        "at AS quoted_at",
        "id % 40 AS yes_bid",
        "41 AS yes_ask",
    )
    slippage_df = fill_slippage(fills_df, quotes_df)
    assert sorted(slippage_df.groupBy("slippage_cents").count().collect()) == [
        (10, 10_000),
        (10.5, 10_000),
    ]
    assert largest_partition_fraction(slippage_df) < 0.5


def test_sliding_windows_shuffle_each_reading_once(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    # Hourly readings, plus a few extra around the first day boundary.
    minutes = [*range(0, 6000, 60), 1409, 1425, 1439, 1451, 1469]
    readings_df = spark.createDataFrame(
        [(minute,) for minute in minutes], "minute bigint"
    ).selectExpr(
        "1L AS station_id",
        "timestamp_seconds(60 * minute) AS ts",
        "double(minute) AS temperature_2m",
    )
    df = temperature_windows(readings_df).selectExpr(
        "unix_seconds(window_end) div 60", "n_readings", "mu", "sigma"
    )
    values_by_window = {
        end: [minute for minute in minutes if end - 30 <= minute < end]
        for end in range(0, 6030, 10)
    }
    assert sorted(map(tuple, df.collect())) == [
        pytest.approx(
            (end, len(values), statistics.mean(values), statistics.stdev(values))
        )
        for end, values in values_by_window.items()
        if len(values) > 1
    ]
    assert rows_shuffled(df) < 1.1 * len(minutes)
