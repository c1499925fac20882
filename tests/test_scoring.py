"""Tests that batch scoring of large ensembles matches MLlib's row-by-row results."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel

from stationcast.models import boosting
from stationcast.models.boosting import (
    BoostedModel,
    BoostingSettings,
    to_labelled_vectors,
)
from tests.support import to_pandas

FEATURES = ["a", "b", "unused"]


@pytest.fixture(autouse=True)
def every_model_is_long(monkeypatch):
    monkeypatch.setattr(boosting, "_LEAST_TREES_FOR_BATCHES", 1)


def table(spark, label_expr, step=1.0):
    features_df = spark.range(1_500, numPartitions=2).selectExpr(
        f"id * {step}D AS a", "id % 5 AS b", "0D AS unused"
    )
    return features_df.selectExpr("*", f"{label_expr} AS label")


@pytest.mark.parametrize(
    "label, settings",
    [
        pytest.param(
            "if(b = 0, sin(a / 40), b)", BoostingSettings(5, 4, 0.05), id="uneven trees"
        ),
        pytest.param(
            "a + 9 * sin(a)",
            BoostingSettings(3, 8, 0.9, max_bins=1_000),
            id="over 256 thresholds",
        ),
        pytest.param("3D", BoostingSettings(2, 1, 0.5), id="no splits"),
    ],
)
def test_batch_predictions_and_losses_match_mllib(spark, label, settings):
    model = BoostedModel.fit(table(spark, label), FEATURES, "label", settings)
    # A step of 0.5 puts feature values exactly on the split thresholds.
    test_df = table(spark, label, step=0.5)
    vectors_df = to_labelled_vectors(test_df, FEATURES, "label")
    mllib_predictions = to_pandas(
        model.trees.transform(vectors_df).select("prediction")
    )["prediction"]
    mllib_losses = {
        loss: list(model.trees.evaluateEachIteration(vectors_df, loss))
        for loss in ("absolute", "squared")
    }
    with patch.multiple(GBTRegressionModel, transform=None, evaluateEachIteration=None):
        np.testing.assert_allclose(
            to_pandas(model.predict(test_df))["prediction"],
            mllib_predictions,
            rtol=1e-12,
            atol=1e-12,
        )
        for loss, expected in mllib_losses.items():
            np.testing.assert_allclose(
                model.loss_by_tree(test_df, "label", loss),
                expected,
                rtol=1e-12,
                atol=1e-12,
            )
        assert model.predict(test_df.where("a < 0")).collect() == []
