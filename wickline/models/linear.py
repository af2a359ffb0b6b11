"""Ridge regression on named feature expressions, fitted in one pass over the data and stored as a small table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, create_map, lit

from wickline.functions.numbers import finite_or_null
from wickline.schemas import DOUBLE, TEXT, TableSpec, make_schema
from wickline.session import cached
from wickline.sources.tables import Warehouse

COEFFICIENTS = TableSpec("coefficients", make_schema(feature=TEXT, weight=DOUBLE))

_INTERCEPT = "intercept"
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature. Null and non-finite features are treated as 0."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        prior: float = 0.0,
    ) -> LinearModel:
        """Fit on ``df``. If it is empty, the model always predicts ``prior``."""
        vector = array_to_vector(array(*map(_finite_or_zero, features.values())))
        with cached(
            df.select(vector.alias("features"), label.alias("label"))
        ) as examples:
            if examples.isEmpty():
                return cls({_INTERCEPT: prior, **dict.fromkeys(features, 0.0)})
            model = GeneralizedLinearRegression(
                family="gaussian", regParam=_RIDGE_PENALTY
            ).fit(examples)
        return cls(
            {
                _INTERCEPT: model.intercept,
                **dict(zip(features, model.coefficients.tolist(), strict=True)),
            }
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> LinearModel:
        return cls(dict(warehouse.read(COEFFICIENTS).collect()))

    def save(self, warehouse: Warehouse) -> None:
        weights = create_map(
            *(lit(item) for pair in self.weights.items() for item in pair)
        )
        warehouse.store(
            COEFFICIENTS,
            warehouse.spark.tvf.explode(weights).toDF(*COEFFICIENTS.columns),
        )

    def predict(self, features: Mapping[str, Column]) -> Column:
        terms = (
            self.weights[name] * _finite_or_zero(value)
            for name, value in features.items()
        )
        return sum(terms, start=lit(self.weights[_INTERCEPT]))


def _finite_or_zero(value: Column) -> Column:
    return coalesce(finite_or_null(value.cast("double")), lit(0.0))
