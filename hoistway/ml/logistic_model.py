"""Scoring and JSON serialisation for fitted logistic regression models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, arrow_udf, get

from hoistway.arrays import from_matrix, to_matrix
from hoistway.functions.values import array_literal
from hoistway.ml.scaling import (
    Features,
    Projection,
    Scaling,
    Transform,
    backward,
    feature_vector,
    apply_transforms,
)

MODES = ("multinomial", "one_vs_rest")


class LogisticModel(Model):
    """Adds `probabilities`, in sorted `classes` order, and the most likely class as `prediction`.

    `weights` has a row per class and a column per output of `transforms`. One-vs-rest
    probabilities are normalised to sum to 1. Ties resolve to the smaller label, and a model without
    classes predicts null.
    """

    def __init__(
        self,
        features: Features,
        mode: str,
        label_type: str,
        classes: Sequence,
        transforms: Sequence[Transform],
        weights: np.ndarray,
        intercepts: np.ndarray,
    ):
        super().__init__()
        self.features = features
        self.mode = mode
        self.label_type = label_type
        self.classes = list(classes)
        self.transforms = list(transforms)
        self.weights = weights
        self.intercepts = intercepts

    @classmethod
    def untrained(cls, features: Features, mode: str, label_type: str) -> LogisticModel:
        return cls(features, mode, label_type, [], [], np.zeros((0, 0)), np.zeros(0))

    @classmethod
    def from_dict(cls, data: dict) -> LogisticModel:
        transforms = [
            (Scaling if "divisor" in fields else Projection)(
                **{name: np.array(values) for name, values in fields.items()}
            )
            for fields in data["transforms"]
        ]
        arrays = {name: np.array(data[name]) for name in ("weights", "intercepts")}
        return cls(**{**data, "transforms": transforms, **arrays})

    def to_dict(self) -> dict:
        """Return the state needed for scoring as a JSON-serialisable dict."""
        return {
            "features": self.features,
            "mode": self.mode,
            "label_type": self.label_type,
            "classes": self.classes,
            "transforms": [
                {name: values.tolist() for name, values in vars(transform).items()}
                for transform in self.transforms
            ],
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn("probabilities", self._probabilities())
        argmax = (
            array_position("probabilities", array_max("probabilities")).cast("int") - 1
        )
        classes = array_literal(self.classes, self.label_type)
        return scored.withColumn("prediction", get(classes, argmax))

    def _probabilities(self) -> Column:
        if not self.classes:
            return array_literal([], "double")
        raw_weights = np.ascontiguousarray(backward(self.transforms, self.weights).T)
        bias = self.intercepts + self.weights @ apply_transforms(
            self.transforms, np.zeros(len(raw_weights))
        )
        one_vs_rest = self.mode == "one_vs_rest"

        @arrow_udf("array<double>")
        def probabilities(vectors: pa.Array) -> pa.Array:
            # Unlike matmul, einsum rounds identical rows identically regardless of batch position.
            logits = (
                np.einsum(
                    "rf,fc->rc", to_matrix(vectors, len(raw_weights)), raw_weights
                )
                + bias
            )
            if one_vs_rest:
                logits = -np.logaddexp(0, -logits)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return from_matrix(exp_logits / exp_logits.sum(axis=1, keepdims=True))

        return probabilities(feature_vector(self.features))
