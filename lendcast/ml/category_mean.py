"""A baseline regressor: the mean label of a row's category.

It follows MLlib's estimator interface, so it can stand wherever a job takes a regressor.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcast.session import reuse


def type_and_collection() -> Transformer:
    """Encoder that gives each pair of item type and collection, nulls included, its own ``category``."""
    return SQLTransformer(statement="SELECT *, to_json(struct(item_type, item_collection)) AS category FROM __THIS__")


class CategoryMean(Estimator):
    """Learns the mean ``label`` of each ``category`` and of all rows."""

    def _fit(self, dataset: DataFrame) -> CategoryMeanModel:
        means = reuse(dataset.groupBy("category").agg(F.avg("label").alias("_mean")))
        return CategoryMeanModel(means, dataset.agg(F.avg("label")).first()[0])


class CategoryMeanModel(Model):
    """Adds ``prediction``; categories without training rows get the mean of all."""

    def __init__(self, means: DataFrame, overall: float | None):
        super().__init__()
        self.means, self.overall = means, overall

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = F.coalesce("_mean", F.lit(self.overall).cast("double"))
        return dataset.join(self.means, "category", "left").withColumn("prediction", prediction).drop("_mean")
