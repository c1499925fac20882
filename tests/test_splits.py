from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from stationcast.operators import splits
from stationcast.plans import validation, validation_sql
from stationcast.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, run_sql


def make_day_counts(spark, row_counts):
    rows = [
        (date(2024, 1, 1) + timedelta(days=n), count)
        for n, count in enumerate(row_counts)
    ]
    return create_small_dataframe(spark, rows, "local_day date, n_rows bigint")


def collect_assignments(days_df, column):
    return [row[column] for row in days_df.orderBy("local_day").collect()]


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(100, (64, 16, 20)), (31, (19, 5, 7)), (15, (9, 3, 3)), (1, (0, 0, 1))],
)
def test_split_sizes(spark, n, sizes):
    counts = Counter(
        collect_assignments(
            splits.grouped_split(make_day_counts(spark, [1] * n)), "split"
        )
    )
    assert (counts["train"], counts["val"], counts["test"]) == sizes


def test_split_assignment_depends_only_on_seed_and_days(spark):
    assignments = collect_assignments(
        splits.grouped_split(make_day_counts(spark, [1] * 100)), "split"
    )
    assert assignments == collect_assignments(
        splits.grouped_split(make_day_counts(spark, range(100)).repartition(7)), "split"
    )
    assert assignments != collect_assignments(
        splits.grouped_split(make_day_counts(spark, [1] * 100), seed=1), "split"
    )
    assert set(assignments[:50]) == set(assignments[50:]) == {"train", "val", "test"}


def test_assigns_every_training_row_with_one_split_per_day(spark, awkward_dir):
    actual = validation.grouped_split(spark, awkward_dir).toArrow()
    expected = run_sql(
        awkward_dir,
        f"SELECT station_id, ts, local_day FROM ({validation_sql.TRAINING_ROWS})",
    )
    assert_same_rows(actual.drop_columns("split"), expected)
    assert actual.to_pandas().groupby("local_day")["split"].nunique().max() == 1


def test_fold_sizes_differ_by_at_most_largest_daily_count(spark):
    row_counts = Random(3).choices([1, 2, 24, 500], k=83)
    fold_sizes = Counter()
    for fold, count in zip(
        collect_assignments(
            splits.grouped_kfold(make_day_counts(spark, row_counts)), "fold"
        ),
        row_counts,
    ):
        fold_sizes[fold] += count
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= max(row_counts)


@pytest.mark.parametrize(
    ("n", "train", "val"),
    [(13, [3, 6, 9, 11], [3, 3, 2, 2]), (3, [1, 2], [1, 1]), (1, [], [])],
)
def test_walk_forward_folds(spark, n, train, val):
    folds = splits.expanding_folds(
        splits.chronological_blocks(make_day_counts(spark, [1] * n))
    ).collect()
    for role, sizes in (("train", train), ("val", val)):
        assert Counter(row.fold for row in folds if row.role == role) == dict(
            enumerate(sizes, start=1)
        )


@pytest.mark.parametrize(("n", "n_train"), [(29, 23), (5, 4), (1, 0)])
def test_holdout_is_last_20_percent_of_days(spark, n, n_train):
    split_df = splits.chronological_holdout(make_day_counts(spark, [1] * n), series=())
    assert collect_assignments(split_df, "split") == ["train"] * n_train + ["val"] * (
        n - n_train
    )


def test_duplicate_days_do_not_duplicate_rows(spark):
    df = spark.range(6).selectExpr(
        "timestamp_seconds(id) AS ts", "date_from_unix_date(id % 3) AS local_day"
    )
    assert splits.rows_for_days(df, df.where("unix_date(local_day) > 0")).count() == 4
