"""Language identification by the character model with the lowest cross-entropy per symbol.

A tenth of the training texts is held out for calibration. It is used to fit a temperature that
converts cross-entropy differences to probabilities, and a rejection threshold on how far a text's
cross-entropy may exceed its best language's median. The final models are trained on all texts.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.kernels import map_texts
from ordermart.llm.kneser_ney import CharacterModels, count_ngrams, estimate_models
from ordermart.llm.ragged import matrix_to_list_array
from ordermart.llm.storage import store
from ordermart.sources.scratch import release

UNDETERMINED = "und"

_CALIBRATION_SAMPLE_MODULUS = 10
_INVERSE_TEMPERATURE_GRID = [2.0 ** (step / 2) for step in range(-12, 9)]
# Above roughly this many symbols, cross-entropy varies more with topic than with sampling noise.
_STABLE_ENTROPY_SYMBOLS = 500


@dataclass(frozen=True)
class LanguageSettings:
    """Training and rejection settings for language identification.

    ``max_ngrams`` caps the entries per language and order; n-grams are still counted over all texts.
    About ``rejection_rate`` of the texts in a known language are rejected as poor fits. A text is
    also rejected if its best language has a probability below ``min_confidence``.
    """

    order: int = 4
    max_ngrams: int = 1_000_000
    rejection_rate: float = 0.002
    min_confidence: float = 0.5


@dataclass(frozen=True)
class Calibration:
    """Parameters fitted on the holdout set.

    ``usual_bits`` is the median cross-entropy per language, ``excess_limit`` is the rejection
    threshold on the normalized excess over it, and ``sharpness`` is the inverse temperature.
    """

    usual_bits: dict[str, float]
    excess_limit: float = math.inf
    sharpness: float = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted character models and their calibration."""

    models: CharacterModels
    calibration: Calibration
    min_confidence: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return one prediction per row of ``docs``, based only on its full ``text``.

        Columns: ``doc_id``, the ``closest`` language (ties go to the first in code point order),
        its ``bits`` per symbol and ``confidence``, a ``rejected`` flag, and ``language``, which is
        ``und`` for rejected rows. If a text is null or has no letters, or no language was trained,
        the row is rejected with ``und`` as ``closest`` and a confidence of 0.
        """
        scored = _with_entropies(docs.select("doc_id", "text"), self.models)
        min_entropy = F.array_min("entropies")
        languages = F.lit(self.models.languages).cast("array<string>")
        closest = F.get(
            languages, (F.array_position("entropies", min_entropy) - 1).cast("int")
        )
        confidence = F.try_divide(
            F.lit(1.0), _softmax_denominator(F.lit(self.calibration.sharpness))
        )
        predictions = scored.select(
            "doc_id",
            "symbols",
            F.coalesce(closest, F.lit(UNDETERMINED)).alias("closest"),
            min_entropy.alias("bits"),
            F.zeroifnull(confidence).alias("confidence"),
        )
        excess = _excess_entropy(
            F.col("bits"), F.col("closest"), self.calibration.usual_bits
        )
        is_rejected = (
            F.isnull("bits")
            | (F.col("confidence") < self.min_confidence)
            | F.coalesce(excess > self.calibration.excess_limit, F.lit(False))
        )
        language = F.when(is_rejected, UNDETERMINED).otherwise(F.col("closest"))
        return predictions.withColumns(
            {"rejected": is_rejected, "language": language}
        ).drop("symbols")


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train on every row with a ``lang`` and a ``text`` containing letters, including duplicates.

    With too few texts for calibration, rejection relies only on the uncalibrated probabilities.
    """
    # Split by text hash so that duplicates land in the same split.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_SAMPLE_MODULUS)) == 0
    examples = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string").alias("language"),
        F.when(is_holdout, "calibration").otherwise("fit").alias("part"),
        "text",
    )
    counts = count_ngrams(examples, settings.order)
    initial_models = estimate_models(
        counts.where("part = 'fit'"), settings.order, settings.max_ngrams
    )
    calibration = _calibrate(
        initial_models, examples.where("part = 'calibration'"), settings
    )
    models = estimate_models(counts, settings.order, settings.max_ngrams)
    release(counts)
    return LanguageIdentifier(models, calibration, settings.min_confidence)


def _with_entropies(texts: DataFrame, models: CharacterModels) -> DataFrame:
    """Replace ``text`` with its ``symbols`` count and ``entropies`` (null if it has no letters)."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(models)

    def score_batch(batch: pa.Array) -> pa.StructArray:
        symbols, bits = broadcast_models.value.cross_entropies(batch)
        return pa.StructArray.from_arrays(
            [symbols, matrix_to_list_array(bits)], ["symbols", "entropies"]
        )

    scores = map_texts(score_batch, "text", "symbols long, entropies array<double>")
    has_letter = F.col("text").rlike(r"\p{L}") & (scores.symbols > 0)
    columns = {
        "symbols": scores.symbols,
        "entropies": F.when(has_letter, scores.entropies),
    }
    return texts.withColumns(columns).drop("text")


def _scaled_entropy_gap(bits: Column) -> Column:
    """Return the cross-entropy gap to the best language, scaled by ``sqrt(symbols)``."""
    return (bits - F.array_min("entropies")) * F.sqrt("symbols")


def _softmax_denominator(inverse_temperature: Column) -> Column:
    """Sum the odds of all languages relative to the best one."""
    return F.aggregate(
        "entropies",
        F.lit(0.0),
        lambda acc, bits: acc + F.exp(-inverse_temperature * _scaled_entropy_gap(bits)),
    )


def _excess_entropy(
    bits: Column, language: Column, median_bits: dict[str, float]
) -> Column:
    """Return the bits above the language's median, normalized for the higher variance of short texts."""
    median_by_language = F.map_from_arrays(
        F.lit(list(median_bits)).cast("array<string>"),
        F.lit(list(median_bits.values())).cast("array<double>"),
    )
    scale = F.sqrt(1 + F.try_divide(F.lit(_STABLE_ENTROPY_SYMBOLS), "symbols"))
    return (bits - median_by_language[language]) / scale


def _calibrate(
    models: CharacterModels, holdout: DataFrame, settings: LanguageSettings
) -> Calibration:
    languages = F.lit(models.languages).cast("array<string>")
    label_bits = F.get(
        "entropies", (F.array_position(languages, F.col("language")) - 1).cast("int")
    )
    stored = store(
        _with_entropies(holdout, models).withColumn("bits", label_bits), "calibration"
    )
    scored = stored.where("bits IS NOT NULL")
    num_examples = scored.count()
    if not num_examples:
        return Calibration({})

    # Round to limit the distinct values that an exact percentile keeps in memory.
    median_bits = dict(
        scored.groupBy("language").agg(F.median(F.round("bits", 2))).collect()
    )
    excess = F.round(_excess_entropy(F.col("bits"), F.col("language"), median_bits), 2)

    # Smooth the labels as in Platt scaling; otherwise perfect separation would give probabilities of 1.
    smoothing = 1 / (num_examples + 2)
    mean_bits = F.aggregate("entropies", F.lit(0.0), lambda acc, x: acc + x) / F.size(
        "entropies"
    )
    target_gap = _scaled_entropy_gap(
        (1 - smoothing) * F.col("bits") + smoothing * mean_bits
    )
    trials = scored.withColumn("sharpness", F.explode(F.lit(_INVERSE_TEMPERATURE_GRID)))
    loss = F.col("sharpness") * target_gap + F.log(
        _softmax_denominator(F.col("sharpness"))
    )
    losses = dict(trials.groupBy("sharpness").agg(F.sum(loss)).collect())

    excess_limit = scored.agg(
        F.percentile(excess, 1 - settings.rejection_rate)
    ).first()[0]
    release(stored)
    return Calibration(
        median_bits, excess_limit, min(_INVERSE_TEMPERATURE_GRID, key=losses.get)
    )
