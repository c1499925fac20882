"""Tests that models are fitted, saved and loaded without fetching individual trees from the JVM."""

from unittest.mock import patch

from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel

from stationcast.models.boosting import BoostedModel, BoostingSettings


def test_individual_trees_are_fetched_lazily_from_jvm(spark, tmp_path):
    train_df = spark.range(50, numPartitions=1).selectExpr(
        "id AS a", "sin(id) AS label"
    )
    with patch.object(
        DecisionTreeRegressionModel,
        "__init__",
        side_effect=AssertionError("A tree was fetched"),
    ):
        fitted_model = BoostedModel.fit(
            train_df, ["a"], "label", BoostingSettings(3, 2, 0.05)
        )
        fitted_model.save(spark, str(tmp_path))
        loaded_model = BoostedModel.load(spark, str(tmp_path))
        assert (
            loaded_model.predict(train_df).collect()
            == fitted_model.predict(train_df).collect()
        )
    mllib_model = GBTRegressionModel.load(str(tmp_path / "trees"))
    assert loaded_model.version == fitted_model.version == mllib_model.uid
    assert [tree.toDebugString for tree in loaded_model.trees.trees] == [
        tree.toDebugString for tree in mllib_model.trees
    ]
