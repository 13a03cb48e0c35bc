"""Helpers that fit Spark ML models on feature expressions, with fallbacks for insufficient training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwatch.session import run_concurrently

_REGULARIZATION = 0.01
_CLUSTER_SEEDS = (1, 2, 3)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label`` is true.

    Falls back to the Laplace-smoothed positive rate if either class is missing from the training data.
    """
    num_examples, num_positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(
        _assemble_features(train_df, features, label)
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a ridge regression and return its prediction expression, or ``fallback`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return fallback
    model = LinearRegression(regParam=_REGULARIZATION / 10, solver="normal").fit(
        _assemble_features(train_df, features, label)
    )
    return _linear_predictor(model.intercept, model.coefficients, features)


def fit_kmeans(
    train_df: DataFrame, features: Sequence[Column], weight: Column, num_clusters: int
) -> Column:
    """Fit k-means with several seeds and return a cluster index expression for the lowest-cost model."""
    vectors = _assemble_features(train_df, features, weight).persist()
    try:
        if vectors.isEmpty():
            return F.lit(0)
        estimators = [
            KMeans(k=num_clusters, seed=seed, weightCol="label", maxIter=100, tol=1e-3)
            for seed in _CLUSTER_SEEDS
        ]
        models = run_concurrently(
            train_df.sparkSession, lambda estimator: estimator.fit(vectors), estimators
        )
    finally:
        vectors.unpersist()
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    distances = [
        F.struct(
            sum(
                (feature - float(value)) ** 2
                for feature, value in zip(features, centroid)
            ).alias("distance"),
            F.lit(cluster_index).alias("number"),
        )
        for cluster_index, centroid in enumerate(sorted(map(tuple, centroids)))
    ]
    return F.array_min(F.array(*distances))["number"]


def _assemble_features(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    named_features = {
        f"feature{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    features_df = df.select(
        label.cast("double").alias("label"),
        *[feature.alias(name) for name, feature in named_features.items()],
    )
    return (
        VectorAssembler(inputCols=list(named_features), outputCol="features")
        .transform(features_df)
        .select("label", "features")
    )


def _linear_predictor(
    intercept: float, coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    return sum(
        (
            feature.cast("double") * float(weight)
            for feature, weight in zip(features, coefficients)
        ),
        F.lit(float(intercept)),
    )
