"""Linear models fitted with Spark ML, saved as small tables and applied as column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, create_map, explode, lit

from shelfweek.schemas import DOUBLE, TEXT, struct
from shelfweek.sources.tables import Table

_TERMS_SCHEMA = struct(term=TEXT, weight=DOUBLE)
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: Mapping[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        terms = {**self.weights, _INTERCEPT: self.intercept}
        terms_map = create_map(*[lit(item) for term in terms.items() for item in term])
        terms_df = spark.range(1, numPartitions=1).select(
            explode(terms_map).alias(*_TERMS_SCHEMA.names)
        )
        Table(spark, path, _TERMS_SCHEMA).write(terms_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        weights = dict(spark.read.schema(_TERMS_SCHEMA).parquet(path).collect())
        intercept = weights.pop(_INTERCEPT)
        return cls(weights, intercept)


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a ridge regression with an L2 penalty of 1/n for n examples. With no examples, the model predicts 0."""
    num_examples = examples.count()
    if num_examples == 0:
        return LinearModel()
    estimator = LinearRegression(solver="normal", regParam=1 / num_examples)
    return _fit_linear_model(estimator, examples, feature_cols, label_col)


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression on a boolean label. Fall back to a smoothed base rate if either class is missing."""
    positives, negatives = examples.agg(
        count_if(col(label_col)), count_if(~col(label_col))
    ).first()
    if not (positives and negatives):
        return LinearModel(intercept=math.log((positives + 1) / (negatives + 1)))
    estimator = LogisticRegression(
        regParam=1 / (positives + negatives), maxIter=40, tol=1e-4
    )
    return _fit_linear_model(estimator, examples, feature_cols, label_col)


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> LinearModel:
    feature_vector = array_to_vector(array(*feature_cols)).alias("features")
    model = estimator.fit(
        examples.select(feature_vector, col(label_col).cast("double").alias("label"))
    )
    return LinearModel(
        dict(zip(feature_cols, model.coefficients.toArray().tolist())), model.intercept
    )
