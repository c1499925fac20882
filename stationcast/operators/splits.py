"""Training, validation and test splits.

Splits are assigned on the table of distinct days shared by all stations, which prevents leakage
between neighbouring stations that observe the same weather. That table has one row per calendar
date regardless of data volume, so it is safe to rank in a single task.

Random splits mix past and future, and rolling windows cross their boundaries. Use the
chronological splits to evaluate forecasts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numbers import ceil_fraction, floor_fraction
from stationcast.operators.joins import join_lookup

DEFAULT_SEED = 42
DEFAULT_FOLDS = 5


def distinct_days(df: DataFrame, day: str = "local_day") -> DataFrame:
    """Return the distinct days across all stations, with their row counts as ``n_rows``."""
    return df.groupBy(day).agg(F.count("*").alias("n_rows"))


def rows_for_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Keep the readings whose ``local_day`` appears in ``days``, which may contain duplicates."""
    selected_days = days.select("local_day").distinct()
    return join_lookup(df, selected_days, ["local_day"], "ts", "left_semi").select(
        *df.columns
    )


def with_day_labels(df: DataFrame, days: DataFrame) -> DataFrame:
    """Join labels such as ``split`` from a table of distinct days onto each reading."""
    # If the labels also depend on the counts, both reuse a single aggregation of the readings.
    days = days.filter("n_rows > 0")
    return join_lookup(
        df,
        days.drop("n_rows"),
        ["local_day"],
        "ts",
        key_counts=days.withColumnRenamed("n_rows", "count"),
    )


def grouped_split(
    days: DataFrame,
    test_fraction: float = 0.2,
    val_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, randomly assigning ``test_fraction`` of the days to test and ``val_fraction`` of the rest to val.

    Counts are rounded up. Sampling uses a hash of the seed and date, so it is independent of row order.
    """
    if not (0 <= test_fraction < 1 and 0 <= val_fraction < 1):
        raise ValueError("Split shares must be at least 0 and below 1")

    def is_sampled(
        fraction: float, sample_seed: int, *partition_columns: str
    ) -> Column:
        window = Window.partitionBy(*partition_columns)
        random_order = window.orderBy(
            F.xxhash64(F.lit(sample_seed), "local_day"), "local_day"
        )
        return F.row_number().over(random_order) <= ceil_fraction(
            F.count("*").over(window), fraction
        )

    flagged_days = days.withColumn("_test", is_sampled(test_fraction, seed))
    split = F.when(F.col("_test"), "test").when(
        is_sampled(val_fraction, seed + 1, "_test"), "val"
    )
    return flagged_days.withColumn("split", split.otherwise("train")).drop("_test")


def grouped_kfold(days: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Assign each day a 1-based validation ``fold``.

    Days are assigned round-robin, largest first, so fold sizes differ by at most the largest day's row count.
    """
    size_rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "local_day")) - 1
    return days.withColumn("fold", size_rank % n_folds + 1)


def chronological_blocks(
    days: DataFrame, n_blocks: int = DEFAULT_FOLDS, day: str = "local_day"
) -> DataFrame:
    """Add ``block``, splitting the days into equal consecutive groups. The first blocks take any remainder."""
    return days.withColumn("block", F.ntile(n_blocks).over(Window.orderBy(day)))


def expanding_folds(day_blocks: DataFrame) -> DataFrame:
    """Build walk-forward folds: in fold i, ``role`` is train for blocks 1 to i and val for block i + 1."""
    last_fold = F.max("block").over(Window.partitionBy()) - 1
    first_fold = F.greatest(F.col("block") - 1, F.lit(1))
    return (
        day_blocks.withColumn("_last_fold", last_fold)
        .filter("_last_fold >= 1")
        .withColumn("fold", F.explode(F.sequence(first_fold, "_last_fold")))
        .withColumn(
            "role", F.when(F.col("block") > F.col("fold"), "val").otherwise("train")
        )
        .drop("_last_fold")
    )


def chronological_holdout(
    daily: DataFrame,
    series: Sequence[str] = ("station_id",),
    day: str = "local_day",
    train_fraction: float = 0.8,
) -> DataFrame:
    """Add ``position``, ``n_days`` and ``split``, assigning the earliest ``train_fraction`` of each series to train.

    If ``series`` is empty, ``daily`` must be a table of distinct days and a single cutoff applies.
    """
    series_window = Window.partitionBy(*series)
    numbered = daily.withColumns(
        {
            "position": F.row_number().over(series_window.orderBy(day)),
            "n_days": F.count("*").over(series_window).cast("int"),
        }
    )
    is_train = F.col("position") <= floor_fraction(F.col("n_days"), train_fraction)
    return numbered.withColumn("split", F.when(is_train, "train").otherwise("val"))
