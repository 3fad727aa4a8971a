"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs
only fixed-size normal equations. These are summed per partition and then aggregated, so all
labelled rows are used regardless of data size. The equations are kept per fold, which gives
out-of-fold scores without refitting. Isotonic regression calibrates those scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.statistics import compute_text_statistics
from ordermart.llm.storage import broadcast_if_small, store
from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import release
from ordermart.workers import ship_package_to_executors

FEATURES = (
    "log1p(n_words)",
    "log1p(word_chars / n_words)",
    "log1p(n_words / n_lines)",
    "log1p(n_symbols / n_words)",
    "log1p(n_stops / n_words)",
    "log1p(n_exclamations / n_words)",
    "n_letters / word_chars",
    "n_capitals / word_chars",
    "n_digits / word_chars",
    "n_short_words / n_words",
    "log1p(n_distinct_words) / log1p(n_words)",
    "n_repeat_words / n_words",
    "dup_line_chars / (word_chars + n_words)",
)
# Stops standardization from amplifying small changes in features with low training variance.
_MIN_SCALE = 0.05
_MAX_Z_SCORE = 4.0
# Scores are clipped and binned for calibration, which bounds the rows collected to the driver.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings for the quality classifier.

    ``bandwidth`` is the kernel bandwidth in standard deviations, and ``threshold`` is the minimum
    score for a document to be kept.
    """

    threshold: float = 0.7
    fourier_features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.05
    folds: int = 5
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Maps feature rows to vectors whose inner products approximate the Gaussian kernel."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (features - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on Fourier features, with an isotonic probability calibration curve."""

    fourier: FourierMap
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1. Texts without words score 0."""
        ship_package_to_executors(statistics.sparkSession)

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            predictions = self.fourier(_to_matrix(features)) @ self.weights
            # Round off floating-point differences caused by the order in which partitions were summed.
            return pa.array(
                np.interp(predictions, self.raw_scores, self.probabilities).round(6)
            )

        score = F.when(
            F.col("n_words") > 0, predict_probability(_features())
        ).otherwise(0.0)
        return statistics.withColumn("score", score)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score`` and ``kept`` for each row of ``docs``.

    The model is fitted on ``labels`` (``doc_id``, ``quality``) as in :func:`fit_quality_model`, and
    a score depends only on the text. Null and blank texts score 0.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    statistics = compute_text_statistics(keyed, "doc_id", "text_hash")
    scored = fit_quality_model(statistics, labels, settings).score(statistics)
    scored = store(scored.select("doc_id", "text_hash", "score"), "scores")
    release(statistics)
    return scored.withColumn("kept", F.col("score") >= settings.threshold)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`score_quality`, with all their columns."""
    rejected = score_quality(docs, labels, settings).where("NOT kept")
    keyed = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc")
    )
    join_keys = ["doc_id", "text_hash"]
    rejected_keys = broadcast_if_small(rejected.select(join_keys).distinct(), rejected)
    return join_null_safe(keyed, rejected_keys, join_keys, "left_anti").select("doc.*")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Fit the model on all non-blank texts whose ``doc_id`` has a ``quality`` label of 0 or 1.

    Multiple labels for a document are averaged. If all labels are equal, every text gets that
    score. If there are no labels, every text scores 1.
    """
    targets = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    examples = statistics.where("n_words > 0").join(targets, "doc_id")
    examples = examples.select(_features().alias("features"), "target")
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold scores.
    fold = F.pmod(F.xxhash64("features"), F.lit(settings.folds)).cast("int")
    examples = store(examples.withColumn("fold", fold), "examples")

    fourier = _fit_fourier_map(examples, settings)
    num_features = 2 * fourier.frequencies.shape[1]
    if examples.isEmpty():
        return QualityModel(fourier, np.zeros(num_features), np.zeros(1), np.ones(1))

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + settings.ridge * np.eye(num_features), equations[:, -1]
        )

    equations_by_fold = _build_normal_equations(examples, fourier, settings.folds)
    total = equations_by_fold.sum(axis=0)
    fold_weights = np.array(
        [solve_ridge(total - held_out) for held_out in equations_by_fold]
    )
    curve = fit_isotonic_curve(
        *_aggregate_out_of_fold_scores(examples, fourier, fold_weights)
    )
    release(examples)
    return QualityModel(fourier, solve_ridge(total), *curve)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of the isotonic regression of ``positives / counts`` on ascending ``scores``.

    Uses the pool adjacent violators algorithm. The curve is constant within each pool and linear
    between pools.
    """
    pools: list[tuple[float, float, float, float]] = []
    for max_score, num_positive, num_rows in zip(scores, positives, counts):
        min_score = max_score
        while pools and pools[-1][2] * num_rows >= num_positive * pools[-1][3]:
            min_score, _, prev_positive, prev_rows = pools.pop()
            num_positive, num_rows = num_positive + prev_positive, num_rows + prev_rows
        pools.append((min_score, max_score, num_positive, num_rows))
    knots = {
        score: num_positive / num_rows
        for *bounds, num_positive, num_rows in pools
        for score in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _features() -> Column:
    return F.array(*(F.expr(f"if(n_words > 0, {feature}, 0D)") for feature in FEATURES))


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _fit_fourier_map(examples: DataFrame, settings: ClassifierSettings) -> FourierMap:
    feature_cols = [F.col("features")[i] for i in range(len(FEATURES))]
    moments = examples.select(
        F.array(*(F.zeroifnull(F.avg(col)) for col in feature_cols)),
        F.array(
            *(F.greatest(F.stddev_pop(col), F.lit(_MIN_SCALE)) for col in feature_cols)
        ),
    )
    centre, scale = np.round(moments.first(), 6)
    shape = (len(FEATURES), settings.fourier_features // 2)
    frequencies = np.random.default_rng(settings.seed).normal(
        0, 1 / settings.bandwidth, shape
    )
    return FourierMap(centre, scale, frequencies)


def _build_normal_equations(
    examples: DataFrame, fourier: FourierMap, num_folds: int
) -> np.ndarray:
    """Return each fold's Gram matrix of Fourier features, with the right-hand side as last column."""
    num_features = 2 * fourier.frequencies.shape[1]
    shape = (num_folds, num_features, num_features + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equations = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [fourier(_to_matrix(batch["features"])), batch["target"]]
            )
            for fold in range(num_folds):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                equations[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch(
            {"cell": np.arange(equations.size), "amount": equations.ravel()}
        )

    # Coalesce so that the number of shuffled matrices scales with cluster size, not data size.
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(num_partitions).mapInArrow(
        sum_partition, "cell long, amount double"
    )
    # Summing with the RDD API would leave a second set of Python workers on every executor.
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return sums.sort_by("cell")["amount"].to_numpy().reshape(shape)


def _aggregate_out_of_fold_scores(
    examples: DataFrame, fourier: FourierMap, fold_weights: np.ndarray
) -> np.ndarray:
    """Return the distinct rounded out-of-fold scores with their positive and total row counts."""

    @F.arrow_udf("double")
    def predict_out_of_fold(features: pa.Array, fold: pa.Array) -> pa.Array:
        predictions = np.einsum(
            "ij,ij->i", fourier(_to_matrix(features)), fold_weights[fold.to_numpy()]
        )
        return pa.array(predictions.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS))

    scored = examples.select(
        predict_out_of_fold("features", "fold").alias("raw"), "target"
    )
    return np.array(
        sorted(scored.groupBy("raw").agg(F.sum("target"), F.count("*")).collect())
    ).T
