"""A wrapper around MLlib's random forest that supports array features and labels of any type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, size, when, xxhash64

from hoistway.functions.names import column
from hoistway.functions.values import array_literal, category_ordinal
from hoistway.ml.scaling import Features, feature_vector

_PARTITION_BYTES = 256 << 20
_MIN_PARTITIONS = 8


class ForestClassifier(Estimator):
    """Random forest using bootstrapping, Gini impurity and sqrt(n_features) candidates per split.

    MLlib draws bootstrap samples per partition. Rows are therefore repartitioned and sorted by a
    unique `key` (a content hash by default), so a seed gives the same forest on any cluster.
    """

    def __init__(
        self,
        features: Features,
        label: str,
        trees: int = 100,
        max_depth: int = 4,
        seed: int = 10,
        key: str | None = None,
    ):
        super().__init__()
        self.features = features
        self.label = label
        self.key = key
        self.trees = trees
        self.max_depth = max_depth
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> ForestModel:
        features = feature_vector(self.features)
        label = column(self.label)
        key = column(self.key) if self.key else xxhash64(features, label)
        df = dataset.filter(label.isNotNull()).select(features, label, key)
        df = df.toDF("features", "label", "key")
        label_type = df.schema["label"].dataType.simpleString()
        n_values = dict(
            df.groupBy("label").agg(F.sum(size("features") + self.trees)).collect()
        )
        classes = sorted(n_values)
        if len(classes) < 2:
            return ForestModel(self.features, label_type, classes, None)

        n_partitions = max(
            _MIN_PARTITIONS, 8 * sum(n_values.values()) // _PARTITION_BYTES
        )
        partitioned_df = df.repartition(n_partitions, "key").sortWithinPartitions("key")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        train_df = partitioned_df.select(
            _as_vector("features").alias("_vector"),
            category_ordinal("label", classes)
            .cast("double")
            .alias("_class", metadata=metadata),
        )
        forest = RandomForestClassifier(
            featuresCol="_vector",
            labelCol="_class",
            predictionCol="_predicted",
            probabilityCol="_probability",
            rawPredictionCol="_votes",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            seed=self.seed,
        )
        return ForestModel(self.features, label_type, classes, forest.fit(train_df))


class ForestModel(Model):
    """Adds a `prediction` column. Without a forest, predicts the only class, or null if none."""

    def __init__(
        self,
        features: Features,
        label_type: str,
        classes: Sequence,
        forest: RandomForestClassificationModel | None,
    ):
        super().__init__()
        self.features = features
        self.label_type = label_type
        self.classes, self.forest = classes, forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = array_literal(self.classes, self.label_type)
        if self.forest is None:
            return dataset.withColumn("prediction", get(classes, 0))
        scored = self.forest.transform(
            dataset.withColumn("_vector", _as_vector(self.features))
        )
        decoded = scored.withColumn(
            "prediction", get(classes, col("_predicted").cast("int"))
        )
        return decoded.drop("_vector", "_predicted", "_probability", "_votes")


def random_forest(
    df: DataFrame, features: Features, label: str, **settings
) -> ForestModel:
    """Fit a `ForestClassifier` to all rows of `df`."""
    return ForestClassifier(features, label, **settings).fit(df)


def _as_vector(features: Features) -> Column:
    """Build a vector. MLlib rejects empty ones, so substitute [0.0] to get the majority class."""
    values = feature_vector(features)
    return array_to_vector(when(size(values) > 0, values).otherwise(array(lit(0.0))))
