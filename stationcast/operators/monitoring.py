"""Data quality checks on the observation feed: missing values, health, gaps and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numbers import finite, log_scale_bin
from stationcast.functions.times import add_hours, seconds_between
from stationcast.operators.cleaning import deduplicate_readings, mark_complete
from stationcast.operators.joins import join_lookup
from stationcast.operators.sequences import (
    SECTION_ROWS,
    time_ordered_window,
    with_neighbour_columns,
    with_running_totals,
)
from stationcast.sources.workspace import materialize
from stationcast.variables import DAY_KEY, MEASURES, READING_KEY, VARIABLES

_DRIFT_RESOLUTION = 64


def missing_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*(F.count_if(F.isnull(name)).alias(name) for name in df.columns))


def null_profile(observations: DataFrame) -> DataFrame:
    """Count the null and non-finite values that cleaning will fill or drop, per station and variable."""
    count_exprs = [
        F.struct(
            F.count(name).alias("given"), F.count(finite(name)).alias("finite")
        ).alias(name)
        for name in VARIABLES
    ]
    return (
        deduplicate_readings(observations)
        .groupBy("station_id")
        .agg(F.count("*").alias("n_readings"), *count_exprs)
        .unpivot(["station_id", "n_readings"], list(VARIABLES), "variable", "n")
        .selectExpr(
            "station_id",
            "variable",
            "n_readings",
            "n_readings - n.given AS n_null",
            "n.given - n.finite AS n_non_finite",
            "(n_readings - n.finite) / n_readings AS missing_share",
        )
    )


def station_health(
    observations: DataFrame,
    stations: DataFrame,
    late_hours: int = 1,
    stale_hours: int = 48,
) -> DataFrame:
    """Summarize duplicate, revised, late, dropped and implausible readings per station.

    Stations missing from ``stations`` are included. A feed is ``stale`` if it has no complete
    reading, or its latest one is more than ``stale_hours`` behind the latest across all stations.
    """
    is_implausible = F.expr(
        "relative_humidity_2m NOT BETWEEN 0 AND 100 OR precipitation < 0"
        " OR wind_speed_10m < 0 OR dew_point_2m > temperature_2m"
    )
    version_counts = (
        mark_complete(observations)
        .withColumn("implausible", F.col("complete") & is_implausible)
        .groupBy(*READING_KEY, "loaded_at", "complete", "implausible")
        .count()
    )
    reading_stats = version_counts.groupBy(*READING_KEY).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        (F.min("loaded_at") > add_hours("ts", late_hours)).alias("late"),
        F.max_by("complete", "loaded_at").alias("complete"),
        F.max_by("implausible", "loaded_at").alias("implausible"),
    )
    station_stats = materialize(
        reading_stats.groupBy("station_id").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_versions").alias("n_versions"),
            F.count("*").alias("n_instants"),
            F.count_if("late").alias("n_late"),
            F.count_if("complete").alias("n_readings"),
            F.count_if("implausible").alias("n_implausible"),
            F.max(F.when(F.col("complete"), F.col("ts"))).alias("last_ts"),
        )
    )
    freshness_cutoff = station_stats.agg(
        add_hours(F.max("last_ts"), -stale_hours)
    ).scalar()
    return (
        stations.select("station_id", F.lit(True).alias("listed"))
        .join(station_stats, "station_id", "full")
        .fillna(0)
        .fillna(False)
        .withColumn(
            "stale", F.coalesce(F.col("last_ts") < freshness_cutoff, F.lit(True))
        )
    )


def observation_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps between consecutive readings that exceed the station's most common sampling interval."""

    def with_previous_ts(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "gap_start", F.lag("ts").over(time_ordered_window(partition_cols))
        )

    intervals = (
        with_neighbour_columns(
            readings.select(*READING_KEY), with_previous_ts, behind=1
        )
        .filter("gap_start IS NOT NULL")
        .select("station_id", "gap_start", F.col("ts").alias("gap_end"))
        .withColumn("gap_s", seconds_between("gap_start", "gap_end"))
    )
    expected_intervals = (
        intervals.groupBy("station_id", "gap_s")
        .count()
        .groupBy("station_id")
        .agg(F.min_by("gap_s", F.struct(-F.col("count"), "gap_s")).alias("step_s"))
    )
    return (
        join_lookup(intervals, expected_intervals, ["station_id"], "gap_end", "left")
        .filter("gap_s > step_s")
        .withColumn("n_missing", F.expr("(gap_s - 1) div step_s"))
    )


def feature_drift(readings: DataFrame, recent_hours: int = 720) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between recent and earlier values, per station and measure.

    The distance is exact: both empirical CDFs are built from running totals over the distinct values.
    """
    group_cols = ["station_id", "measure"]
    materialized_readings = materialize(readings.select(*READING_KEY, *MEASURES))
    cutoff_ts = add_hours(F.max("ts"), -recent_hours)
    station_stats = materialize(
        materialized_readings.groupBy("station_id").agg(
            F.when(F.min("ts") <= cutoff_ts, cutoff_ts).alias("border"),
            F.count("*").alias("count"),
        )
    )
    value_counts = materialize(
        _count_values_by_period(materialized_readings, station_stats)
    )
    period_stats = materialize(
        value_counts.groupBy(*group_cols).agg(
            F.sum("earlier").alias("n_earlier"),
            F.sum("recent").alias("n_recent"),
            F.expr("try_divide(sum(value * earlier), sum(earlier)) AS mean_earlier"),
            F.expr("try_divide(sum(value * recent), sum(recent)) AS mean_recent"),
        )
    )
    # Sample sizes are the same for all of a station's measures, so deduplicate for a much smaller lookup.
    sample_sizes = materialize(
        period_stats.select("station_id", "n_earlier", "n_recent").distinct()
    )
    running_total_cols = {
        "earlier_so_far": F.col("earlier"),
        "recent_so_far": F.col("recent"),
    }
    cumulative_counts = with_running_totals(
        value_counts, group_cols, "bin", "value", running_total_cols
    )
    cdf_diff = F.expr("abs(earlier_so_far / n_earlier - recent_so_far / n_recent)")
    ks_distances = (
        join_lookup(
            cumulative_counts,
            sample_sizes,
            ["station_id"],
            "value",
            key_counts=station_stats,
        )
        .groupBy(*group_cols)
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )
    return period_stats.join(ks_distances, group_cols)


def peer_check(
    daily: DataFrame, stations: DataFrame, threshold_f: float = 15.0
) -> DataFrame:
    """Compare each station's day-over-day change in mean temperature with the other stations in its hub.

    Weather affects a whole region, so a change more than ``threshold_f`` from the peer mean is flagged
    as ``suspect``. The peer mean uses the hub total minus the station's own change to avoid a self-join.
    """
    station_window = Window.partitionBy("station_id").orderBy("local_day")
    is_consecutive_day = (
        F.datediff("local_day", F.lag("local_day").over(station_window)) == 1
    )
    temperature_change = F.when(
        is_consecutive_day, F.col("tavg_f") - F.lag("tavg_f").over(station_window)
    )
    daily_changes = materialize(
        daily.withColumn("change_f", temperature_change)
        .join(stations.select("station_id", "hub_id"), "station_id")
        .filter("change_f IS NOT NULL AND hub_id IS NOT NULL")
        .select(*DAY_KEY, "hub_id", "change_f")
    )
    hub_day_key = ["hub_id", "local_day"]
    hub_totals = daily_changes.groupBy(*hub_day_key).agg(
        F.expr("count(*) - 1 AS n_peers"), F.sum("change_f").alias("total")
    )
    return (
        join_lookup(
            daily_changes, hub_totals.filter("n_peers > 0"), hub_day_key, "station_id"
        )
        .selectExpr(
            *daily_changes.columns,
            "n_peers",
            "(total - change_f) / n_peers AS peer_change_f"
        )
        .withColumn(
            "suspect", F.expr("round(abs(change_f - peer_change_f), 6)") > threshold_f
        )
    )


def _count_values_by_period(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count occurrences of each value up to and after the station's cutoff timestamp (``border``).

    Stations without a cutoff are excluded. Readings are rebalanced by station first so that equal
    values are pre-aggregated before the shuffle. Values are binned only for stations with more than
    ``SECTION_ROWS`` readings.
    """
    cutoffs = stations.filter("border IS NOT NULL").select(
        "station_id", "border", (F.col("count") > SECTION_ROWS).alias("is_large")
    )
    value_bin = F.when(
        F.col("is_large") | F.isnull("value"), log_scale_bin("value", _DRIFT_RESOLUTION)
    ).otherwise(0)
    return (
        join_lookup(readings, cutoffs, ["station_id"], "ts", key_counts=stations)
        .selectExpr("station_id", "is_large", "ts > border AS is_recent", *MEASURES)
        .hint("rebalance", "station_id")
        .unpivot(
            ["station_id", "is_large", "is_recent"], list(MEASURES), "measure", "value"
        )
        .groupBy("station_id", "measure", "value")
        .agg(
            F.expr("count_if(NOT is_recent) AS earlier"),
            F.expr("count_if(is_recent) AS recent"),
            F.expr("any(is_large) AS is_large"),
        )
        .select(
            "station_id",
            "measure",
            value_bin.alias("bin"),
            "value",
            "earlier",
            "recent",
        )
    )
