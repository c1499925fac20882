"""Load MLlib gradient-boosted tree models without per-tree JVM round trips."""

from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession


class StoredTrees(GBTRegressionModel):
    """A GBT model that creates the Python wrappers for its individual trees lazily.

    PySpark discovers a model's parameters by reading every attribute that is not a plain property. In
    ``GBTRegressionModel`` that includes ``trees``, which takes far longer than loading the model.
    """

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "StoredTrees":
        """Load the model saved at ``path`` in MLlib format."""
        model = cls(GBTRegressionModel.read().session(spark)._jread.load(path))
        model._transfer_params_from_java()
        return model

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        """The individual trees, in boosting order."""
        return [
            DecisionTreeRegressionModel(java_tree)
            for java_tree in self._call_java("trees")
        ]
