"""Quality rules with adaptive thresholds per language and source.

Long words are normal in German and symbols are normal in a source about programming, so no fixed
threshold suits all groups. Each signal gets a quantile sketch per language and source, and a
document fails if it falls outside its group's interquartile range (IQR) fences. Unlike percentile
cutoffs, fences reject nothing in a group that has no outliers.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import sketches
from ordermart.llm.statistics import compute_text_statistics
from ordermart.llm.storage import store
from ordermart.operators.frames import join_null_safe

_GROUP_KEYS = ["lang", "source"]
_QUANTILES = {"q1": 0.25, "q3": 0.75, "tail": 0.95}


class Signal(NamedTuple):
    """A ratio of text statistics, its minimum spread, and whether ``low`` or ``high`` outliers fail.

    Many signals are 0 in most documents. ``least_spread`` is a lower bound on the IQR, so that a
    single symbol does not make a document an outlier.

    If both quartiles of a ``per_word`` count are 0, the group's 95th percentile is used as the
    spread. That percentile may itself come from low-quality text, so it can only narrow the fence,
    and one occurrence in a minimum-length text always passes.
    """

    ratio: str
    least_spread: float
    low: bool = False
    high: bool = False
    per_word: bool = False


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", 0.6, low=True, high=True),
    "letters": Signal("try_divide(n_letters, word_chars)", 0.06, low=True),
    "symbols": Signal(
        "try_divide(n_symbols, n_words)", 0.025, high=True, per_word=True
    ),
    "capitals": Signal("try_divide(n_capitals, word_chars)", 0.05, high=True),
    "exclamations": Signal(
        "try_divide(n_exclamations, n_words)", 0.05, high=True, per_word=True
    ),
    "duplicate_lines": Signal(
        "try_divide(dup_line_chars, word_chars + n_words)", 0.1, high=True
    ),
    "repeated_words": Signal("try_divide(n_repeat_words, n_words)", 0.1, high=True),
}


@dataclass(frozen=True)
class RuleSettings:
    """Base rule thresholds and the IQR multiplier (``fence``) for outlier detection.

    A source with fewer than ``min_group_documents`` in a language falls back to the language's
    quartiles, and a language below that minimum falls back to the corpus quartiles.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 4.0
    min_group_documents: int = 100


def evaluate_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, statistics and rule results for each row of ``docs``.

    ``base_failed`` flags texts with too few words or too many repeated words, including all null
    and empty texts. ``failed_signals`` lists the signals outside their fences, and ``kept`` is true
    if both checks pass. Fences are inclusive. A null language or source forms its own group, and
    duplicate rows are counted separately.
    """
    stats_df = compute_text_statistics(docs, "doc_id", *_GROUP_KEYS)
    thresholds = compute_thresholds(
        store(signal_sketches(stats_df), "signal-sketches"), settings
    )
    fences = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("lowest", "highest")))
    )
    group_fences = store(
        thresholds.groupBy(*_GROUP_KEYS).agg(fences.alias("fences")), "fences"
    )

    def flag_outlier(name: str, signal: Signal) -> Column:
        value = F.expr(signal.ratio)
        fence = F.col("fences")[name]
        return F.when((value < fence.lowest) | (value > fence.highest), name)

    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * word_count
    )
    failed_signals = F.array_compact(
        F.array(*(flag_outlier(*entry) for entry in SIGNALS.items()))
    )
    evaluated_df = join_null_safe(stats_df, group_fences, _GROUP_KEYS, "left").select(
        *stats_df.columns,
        ((word_count < settings.min_words) | is_repetitive).alias("base_failed"),
        failed_signals.alias("failed_signals"),
    )
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_signals) = 0")
    )


def signal_sketches(stats_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``, skipping texts with no words."""
    ratios = (F.expr(signal.ratio).alias(name) for name, signal in SIGNALS.items())
    values = stats_df.select(*_GROUP_KEYS, *ratios).unpivot(
        _GROUP_KEYS, list(SIGNALS), "signal", "value"
    )
    return sketches.sketch(values, [*_GROUP_KEYS, "signal"], "value")


def compute_thresholds(
    sketch_df: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` passing value per group and signal; null is unbounded.

    ``sketch_df`` may be the union of several results of :func:`signal_sketches`.
    """

    def compute_quantiles(keys: list[str], alias: str, min_count: int) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            sketches.merge(sketch_df, keys), keys, _QUANTILES
        )
        return estimates.select(
            *keys,
            F.when(F.col("count") >= min_count, F.struct(*_QUANTILES)).alias(alias),
        )

    min_docs = settings.min_group_documents
    levels = compute_quantiles([*_GROUP_KEYS, "signal"], "own", min_docs)
    levels = join_null_safe(
        levels,
        compute_quantiles(["lang", "signal"], "language", min_docs),
        ["lang", "signal"],
    )
    levels = join_null_safe(
        levels, compute_quantiles(["signal"], "corpus", 0), ["signal"]
    )

    def get_signal_field(field: str) -> Column:
        values = [getattr(signal, field) for signal in SIGNALS.values()]
        return F.map_from_arrays(F.lit(list(SIGNALS)), F.lit(values))[F.col("signal")]

    quantiles = F.coalesce("own", "language", "corpus")
    margin = settings.fence * F.greatest(
        quantiles.q3 - quantiles.q1, get_signal_field("least_spread")
    )
    tail_margin = F.greatest(
        settings.fence * quantiles.tail, F.lit(1 / max(settings.min_words, 1))
    )
    is_sparse = get_signal_field("per_word") & (quantiles.q3 == 0)
    margin = F.when(is_sparse, F.least(tail_margin, margin)).otherwise(margin)
    return levels.select(
        *_GROUP_KEYS,
        "signal",
        F.when(get_signal_field("low"), quantiles.q1 - margin).alias("lowest"),
        F.when(get_signal_field("high"), quantiles.q3 + margin).alias("highest"),
    )
