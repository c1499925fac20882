"""Tests for staggered boosting, where trees share Spark jobs, against a brute-force reference and MLlib."""

import pickle
import uuid
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stationcast.models import binned_rows, boosting, staggered
from stationcast.models.boosting import BoostedModel, BoostingSettings
from stationcast.sources.workspace import get_shared_folder
from tests.support import to_pandas

FEATURES = ["a", "b", "c"]
SETTINGS = BoostingSettings(n_estimators=25, max_depth=4, learning_rate=0.05)


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    table = pd.DataFrame(
        rng.integers(0, 12, (3_000, 3)).astype(float), columns=FEATURES
    )
    return table.assign(
        label=table.eval("a * b / 9 + 4 * sin(c)") + rng.normal(size=len(table))
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table).coalesce(2)


@pytest.fixture(autouse=True)
def no_reused_fits():
    boosting._recent_fits.clear()


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def reference_fit(features, labels, settings):
    """Fit by exhaustive split search and return the training predictions.

    Each level above the deepest uses residuals that are stale by one more tree.
    """
    residual_history = [labels]
    for tree_index in range(settings.n_estimators):
        nodes = [np.arange(len(labels))]
        for staleness in reversed(range(settings.max_depth)):
            residuals = residual_history[
                max(tree_index - staleness, min(tree_index, 1))
            ]

            def compute_squared_error(children):
                return sum(len(child) * residuals[child].var() for child in children)

            def find_best_split(node):
                masks = [
                    column <= threshold
                    for column in features[node].T
                    for threshold in np.unique(column)[:-1]
                ]
                return min(
                    [[node[mask], node[~mask]] for mask in masks],
                    key=compute_squared_error,
                    default=[node],
                )

            nodes = [child for node in nodes for child in find_best_split(node)]
        residual_history.append(residual_history[-1].copy())
        for node in nodes:
            residual_history[-1][node] -= residuals[node].mean() * (
                settings.learning_rate if tree_index else 1
            )
    return labels - residual_history[-1]


def test_fit_runs_about_one_job_per_tree(spark, rows):
    model, n_jobs = count_jobs(
        spark,
        lambda: BoostedModel.fit(rows, FEATURES, "label", SETTINGS.with_trees(40)),
    )
    assert model.n_trees == 40
    assert 40 < n_jobs < 80


def test_fit_with_many_tasks_and_checkpoints_matches_brute_force(
    spark, rows, table, monkeypatch
):
    monkeypatch.setattr(binned_rows, "_VALUES_PER_TASK_START", 4_000)
    monkeypatch.setattr(binned_rows, "_CHUNKS_PER_BLOCK", 1)
    monkeypatch.setattr(binned_rows, "_STEPS_PER_CHECKPOINT", 10)
    get_shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    model = BoostedModel.fit(rows, FEATURES, "label", SETTINGS)
    assert set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
    expected = reference_fit(
        table[FEATURES].to_numpy(), table["label"].to_numpy(), SETTINGS
    )
    np.testing.assert_allclose(
        to_pandas(model.predict(rows))["prediction"], expected, atol=1e-5
    )
    error_reduction = (
        len(table) * table["label"].var(ddof=0)
        - ((table["label"] - expected) ** 2).sum()
    )
    assert sum(model.error_reductions(spark).values()) == pytest.approx(error_reduction)


def test_each_tree_builds_histograms_from_its_own_subsample(spark):
    n_rows = 150_000
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "array(double(id % 4), double(id % 3)) AS features",
        "double(id % 5) AS label",
        "pmod(xxhash64(id), 4294967296) AS hash",
    )
    partial_trees = [
        ([(0, 1), (1, 0), (1, 1)], 2_654_435_761),
        ([(1, 0)], 40_503),
        ([], 1),
    ]
    with closing(
        binned_rows.BinnedRows(df, n_rows, [np.arange(3) + 0.5, np.arange(2) + 0.5])
    ) as binned:
        histograms = binned.sums(partial_trees, 0.8)
    ids = np.arange(n_rows)
    hashes = df.select("hash").toArrow()["hash"].to_numpy()
    node_ids_by_tree = [
        np.where(ids % 4 > 1, 2 + (ids % 3 > 1), ids % 3 > 0),
        1 * (ids % 3 > 0),
        0 * ids,
    ]
    for histogram, node_ids, (_, hash_multiplier) in zip(
        histograms, node_ids_by_tree, partial_trees, strict=True
    ):
        is_sampled = hashes * hash_multiplier % 2**32 < 0.8 * 2**32
        expected = np.zeros_like(histogram)
        assert is_sampled.mean() == pytest.approx(0.8, abs=0.01)
        for feature, bins in enumerate([ids % 4, ids % 3]):
            np.add.at(expected, (node_ids, feature, bins), is_sampled * (ids % 5 + 1j))
        np.testing.assert_array_equal(histogram, expected)


def test_sampling_depends_on_seed_but_not_partitioning(rows):
    settings = BoostingSettings(4, 3, 0.05, subsample=0.8, colsample_bytree=0.6)
    baseline, repartitioned, reseeded = (
        to_pandas(
            BoostedModel.fit(train_df, FEATURES, "label", fit_settings).predict(rows)
        )["prediction"]
        for train_df, fit_settings in [
            (rows, settings),
            (rows.repartition(3), replace(settings, max_bins=63)),
            (rows, replace(settings, seed=-7)),
        ]
    )
    np.testing.assert_allclose(baseline, repartitioned, atol=1e-5)
    assert not np.allclose(baseline, reseeded, atol=1e-3)


def test_bins_are_equal_frequency_and_dominant_value_uses_one_bin(spark):
    df = spark.range(1_000).selectExpr(
        "array(double(id), greatest(id - 929D, 0), 5D) AS features", "0D AS label"
    )
    uniform_edges, mostly_zero_edges, constant_edges = staggered._compute_bin_edges(
        df, 8
    )
    assert list(uniform_edges) == [125 * step - 0.5 for step in range(1, 8)]
    assert list(mostly_zero_edges) == [10 * step + 0.5 for step in range(7)]
    assert len(constant_edges) == 0


def test_fit_on_single_row_predicts_its_label(spark):
    df = spark.sql("SELECT 1D AS a, 7.5D AS label")
    model = BoostedModel.fit(
        df, ["a"], "label", BoostingSettings(3, 2, 0.05, subsample=0.1)
    )
    assert (model.n_trees, model.predict(df).first().prediction) == (3, 7.5)


def test_fit_rejects_null_labels_and_empty_input(spark):
    df = spark.range(9, numPartitions=1).selectExpr("id AS a", "nullif(id, 4) AS label")
    with pytest.raises(Exception, match="must be finite"):
        BoostedModel.fit(df, ["a"], "label", SETTINGS)
    with pytest.raises(ValueError, match="no labelled rows"):
        BoostedModel.fit(df.where("a < 0"), ["a"], "label", SETTINGS)


def test_histograms_include_default_bins_omitted_from_sparse_storage(
    spark, monkeypatch
):
    monkeypatch.setattr(binned_rows, "_CHUNKS_PER_BLOCK", 16)
    n_rows, n_levels = 40_000, 60
    one_hot_sql = ", ".join(
        f"double(id % {n_levels} = {level})" for level in range(n_levels)
    )
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        f"array(double(id % 4), double(least(id % 23, 2)), double(id >= 30000), 0D, {one_hot_sql}) AS features",
        "double(id % 7) AS label",
        "id AS hash",
    )
    ids = np.arange(n_rows)
    bins = np.array(
        [
            ids % 4,
            np.minimum(ids % 23, 2),
            ids >= 30_000,
            0 * ids,
            *np.eye(n_levels)[ids % n_levels].T,
        ],
        int,
    )
    with closing(
        binned_rows.BinnedRows(
            df, n_rows, [np.arange(column.max()) + 0.5 for column in bins]
        )
    ) as binned:
        for _ in range(10):
            binned.subtract(([(4, 0)], np.array([0.5, -2.0])))
        (histogram,) = binned.sums([([(1, 1)], 1)], 1.0)
        cached_bytes = binned.blocks.map(lambda record: len(pickle.dumps(record))).sum()
    expected = np.zeros((2, len(bins), 4), complex)
    residuals = ids % 7 - np.where(bins[4], -20.0, 5.0)
    for feature, column in enumerate(bins):
        np.add.at(expected, (1 * (bins[1] > 1), feature, column), residuals + 1j)
    np.testing.assert_array_equal(histogram, expected)
    assert cached_bytes < bins.size / 2
