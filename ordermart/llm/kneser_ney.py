"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), one per language.

Tasks count the highest-order n-grams. Spark derives the continuation counts, discounts and back-off
weights from those counts, and the fitted models are arrays sorted by n-gram hash. Text is
lowercased, and each run of characters other than letters and marks is collapsed to one space, so
digits, punctuation and markup do not affect language identification.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.kernels import iter_chunks, sanitize_text
from ordermart.llm.ragged import Ragged, characters, concat_ranges
from ordermart.llm.storage import store
from ordermart.operators.frames import join_null_safe, stack
from ordermart.sources.scratch import release
from ordermart.workers import ship_package_to_executors

# The lowest order backs off to a uniform distribution over all Unicode letters.
ALPHABET_SIZE = 150_000
# Maximum total n-grams across all languages: about 250 MB per Python worker.
MAX_MODEL_NGRAMS = 10_000_000

_SPACE = ord(" ")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SortedTable:
    """A binary-search lookup table keyed by n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.Array, values: pa.Array, order: int) -> "SortedTable":
        """Build a table of n-grams up to length ``order``. Duplicates must have equal values."""
        padded = pc.utf8_lpad(ngrams, order, "\0").to_numpy(zero_copy_only=False)
        symbols = padded.astype(f"<U{order}").view(np.uint32).reshape(-1, order)
        hashes, first_indices = np.unique(_hash_ngrams(symbols.T), return_index=True)
        return cls(hashes, values.to_numpy()[first_indices])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` where it is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """Per-language discounted n-gram probabilities (``shares``) and context back-off weights."""

    order: int
    languages: list[str]
    shares: list[SortedTable]
    backoffs: list[SortedTable]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, per language."""
        probs = np.full((len(self.languages), len(ngrams)), 1 / ALPHABET_SIZE)
        for length in range(1, self.order + 1):
            suffixes = ngrams[:, -length:]
            hashes, first_indices, inverse = np.unique(
                _hash_ngrams(suffixes.T), return_index=True, return_inverse=True
            )
            context_hashes = _hash_ngrams(suffixes[first_indices, :-1].T)
            for lang_probs, discounted_probs, backoffs in zip(
                probs, self.shares, self.backoffs
            ):
                lang_probs *= backoffs.get(context_hashes, 1.0)[inverse]
                lang_probs += discounted_probs.get(hashes, 0.0)[inverse]
        return probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's symbol count and per-language cross-entropy in bits per symbol."""
        ngram_ids, ngrams = _extract_ngrams(texts, self.order)
        total_bits = np.zeros((len(texts), len(self.languages)))
        for lang_index, surprisal in enumerate(-np.log2(self.probabilities(ngrams))):
            total_bits[:, lang_index] = ngram_ids.sums(
                surprisal[ngram_ids.values], np.float64
            )
        return ngram_ids.lengths, total_bits / np.maximum(ngram_ids.lengths, 1)[:, None]


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Compute and store the total ``count`` of each ``ngram`` per ``language`` and ``part``."""
    ship_package_to_executors(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.drop_columns(["text"]).to_pandas().groupby(["language", "part"])
            )
            for row_indices in groups.indices.values():
                group_texts = batch["text"].take(row_indices)
                for chunk in iter_chunks(group_texts):
                    ngram_ids, ngrams = _extract_ngrams(group_texts[chunk], order)
                    ngram_strings = pa.array(
                        ngrams.view(f"<U{order}").ravel(), pa.string()
                    )
                    keys = batch.drop_columns(["text"]).take(
                        np.full(len(ngrams), row_indices[0])
                    )
                    counts = pa.array(np.bincount(ngram_ids.values), pa.int64())
                    yield keys.append_column("ngram", ngram_strings).append_column(
                        "count", counts
                    )

    partials = texts.select(
        "language", "part", sanitize_text("text").alias("text")
    ).mapInArrow(
        count_partition, "language string, part string, ngram string, count long"
    )
    totals = partials.groupBy("language", "part", "ngram").agg(
        F.sum("count").alias("count")
    )
    return store(totals, "ngram-counts")


def estimate_models(counts: DataFrame, order: int, max_ngrams: int) -> CharacterModels:
    """Fit the models from the output of :func:`count_ngrams`.

    Each language and order retains at most ``max_ngrams`` distinct n-grams. The least frequent are
    pruned first, with ties pruned together. Their probability mass moves to the back-off weight,
    so every distribution still sums to 1.
    """
    counts_by_order = [
        counts.groupBy("language", "ngram").agg(F.sum("count").alias("count"))
    ]
    for _ in range(order - 1):
        suffix = F.substring("ngram", 2, order).alias("ngram")
        counts_by_order.append(counts_by_order[-1].groupBy("language", suffix).count())
    ngrams = stack(counts_by_order).withColumns(
        {
            "length": F.length("ngram"),
            "context": F.expr("left(ngram, length(ngram) - 1)"),
        }
    )
    ngrams = store(ngrams, "ngram-levels")

    histogram = ngrams.groupBy("language", "length", "count").agg(
        F.count("*").alias("n")
    )
    count_desc_window = Window.partitionBy("language", "length").orderBy(
        F.desc("count")
    )
    histogram = histogram.withColumn(
        "fits", F.sum("n").over(count_desc_window) <= max_ngrams
    )
    # Ney's discount from n-grams seen once and twice, smoothed to avoid 0 and 1 on small datasets.
    discount_sql = (
        "(sum(if(count = 1, n, 0)) + 1) / (sum(if(count <= 2, count * n, 0)) + 2)"
    )
    params_by_order = histogram.groupBy("language", "length").agg(
        F.expr(discount_sql).alias("discount"),
        F.expr("min(if(fits, count, NULL)) AS least_count"),
    )
    is_retained = F.col("count") >= F.col("least_count")
    discounted = join_null_safe(
        ngrams, params_by_order, ["language", "length"]
    ).withColumn("left", F.when(is_retained, F.expr("count - discount")))
    contexts = discounted.groupBy("language", "context").agg(
        F.sum("count").alias("total"),
        F.expr(
            "sum(if(left IS NULL, count, 0)) + count(left) * max(discount) AS freed"
        ),
    )
    entries = join_null_safe(
        discounted.where(is_retained), contexts, ["language", "context"]
    ).selectExpr(
        "language",
        "ngram",
        "context",
        "left / total AS share",
        "freed / total AS backoff",
    )
    entries = store(entries, "ngram-entries")
    if entries.count() > MAX_MODEL_NGRAMS:
        raise ValueError(
            f"the models exceed {MAX_MODEL_NGRAMS} n-grams; lower max_ngrams"
        )
    models = _to_character_models(entries.toArrow(), order)
    release(ngrams, entries)
    return models


def _to_character_models(entries: pa.Table, order: int) -> CharacterModels:
    models = CharacterModels(
        order, sorted(entries["language"].unique().to_pylist()), [], []
    )
    for language in models.languages:
        lang_rows = entries.filter(pc.equal(entries["language"], language))
        models.shares.append(
            SortedTable.of(lang_rows["ngram"], lang_rows["share"], order)
        )
        models.backoffs.append(
            SortedTable.of(lang_rows["context"], lang_rows["backoff"], order)
        )
    return models


def _char_to_symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(columns: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes of n-grams given column by column. Leading zeros have no effect."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for symbols in columns:
        hashes *= _HASH_BASE
        hashes += symbols
    return hashes


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[Ragged, np.ndarray]:
    """Return the ID of the n-gram ending at each symbol, and the distinct n-grams indexed by ID."""
    pad_length = order - 1
    padded = [f"{' ' * pad_length}{text} " for text in texts.to_pylist()]
    symbols = characters(padded, _char_to_symbol, np.uint32)
    is_letter = symbols.values != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[concat_ranges(symbols.starts, np.full(len(texts), pad_length))] = True
    symbols = symbols.where(keep_mask)

    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols.values, (0, order)), order
    )
    lengths = symbols.lengths - pad_length
    offsets = concat_ranges(symbols.starts, lengths)
    ngram_ids, unique_hashes = pd.factorize(
        _hash_ngrams(windows.T)[offsets], size_hint=1 << 16
    )
    offset_by_id = np.empty(len(unique_hashes), np.int64)
    offset_by_id[ngram_ids] = offsets
    return Ragged.of_lengths(ngram_ids, lengths), windows[offset_by_id]
