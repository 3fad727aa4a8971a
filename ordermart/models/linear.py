"""Regularised linear models over hashed features, fitted by Spark ML and stored for scoring.

Feature hashing needs no vocabulary of regions or sellers, so the model's size does not grow with
the data and an unseen category simply has no weight.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.models.convergence import converged
from ordermart.sources.scratch import cached
from ordermart.sources.versions import VersionedOutput

_HASHED_FEATURES = 2**14
_MAX_ITERATIONS = 200
# Ridge penalty, expressed as the row count at which a category's effect is shrunk by half.
_PRIOR_ROWS = 40
# A binary label with rare positives carries about a tenth of the information of a continuous one.
_LABEL_INFORMATION = 0.1


@dataclass(frozen=True)
class Features:
    """Features as named SQL expressions. Null becomes 0 if numeric, or else a separate category."""

    numbers: Mapping[str, str] = field(default_factory=dict)
    categories: Mapping[str, str] = field(default_factory=dict)

    def __add__(self, other: "Features") -> "Features":
        return Features(
            {**self.numbers, **other.numbers}, {**self.categories, **other.categories}
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        input_exprs = {}
        for name, sql in self.numbers.items():
            input_exprs[f"number_{name}"] = f"zeroifnull(double({sql}))"
        for name, sql in self.categories.items():
            input_exprs[f"category_{name}"] = (
                f"coalesce('is ' || string({sql}), 'missing')"
            )
        hasher = FeatureHasher(
            inputCols=list(input_exprs),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        )
        input_df = df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in input_exprs.items())
        )
        return hasher.transform(input_df).drop(*input_exprs)


def fit_classifier(
    train_df: DataFrame, features: Features, label: str, location: str
) -> None:
    """Fit and store a logistic regression on a binary (0/1) label."""
    estimator = LogisticRegression(family="binomial")
    _fit(
        estimator, _PRIOR_ROWS * _LABEL_INFORMATION, train_df, features, label, location
    )


def fit_regressor(
    train_df: DataFrame, features: Features, label: str, location: str
) -> None:
    """Fit and store a least-squares regression."""
    _fit(LinearRegression(), _PRIOR_ROWS, train_df, features, label, location)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    penalty: float,
    train_df: DataFrame,
    features: Features,
    label: str,
    location: str,
) -> None:
    labelled = train_df.withColumn("label", F.expr(label)).where("label IS NOT NULL")
    model, iterations = None, 0
    with cached(
        features.vectorize(labelled).select("features", "label"), eager=False
    ) as vectors:
        if n_rows := vectors.count():
            estimator.setParams(
                regParam=penalty / n_rows,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
                tol=1e-5,
            )
            model = estimator.fit(vectors)
            iterations = model.summary.totalIterations

    def write_model(version_dir: str) -> None:
        if model is not None:
            model.save(f"{version_dir}/model")

    VersionedOutput(train_df.sparkSession, location).publish(
        write_model,
        is_classifier=isinstance(estimator, LogisticRegression),
        features=asdict(features),
        training_rows=n_rows,
        iterations=iterations,
        converged=converged(f"the model of {label}", iterations, _MAX_ITERATIONS),
    )


class StoredModel:
    """A stored model together with the feature definitions it was fitted on."""

    def __init__(self, spark: SparkSession, location: str):
        version = VersionedOutput(spark, location).require_current()
        self._features = Features(**version.properties["features"])
        self._is_classifier = version.properties["is_classifier"]
        self._model = None
        if version.properties["training_rows"]:
            model_class = (
                LogisticRegressionModel
                if self._is_classifier
                else LinearRegressionModel
            )
            self._model = model_class.load(f"{version.path}/model")

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add the positive-class probability or predicted value as column ``output``.

        If the training set was empty, a classifier returns 0.5 and a regressor returns 0.
        """
        if self._model is None:
            return df.withColumn(output, F.lit(0.5 if self._is_classifier else 0.0))
        scored = self._model.transform(self._features.vectorize(df))
        prediction = (
            vector_to_array("probability")[1]
            if self._is_classifier
            else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias(output))
