"""Document-level text statistics shared by the quality rules and the quality classifier."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermart.llm.kernels import SMALL_CHUNK_BYTES, map_texts
from ordermart.llm.ragged import (
    Ragged,
    characters,
    dictionary_encode_parts,
    concat_ranges,
    words,
)
from ordermart.llm.storage import store_in_small_batches

_CHARACTER_CLASSES = {
    "n_symbols": lambda character: character in "#*$%&|<>",
    "n_letters": lambda character: unicodedata.category(character)[0] in "LM",
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
    "n_stops": lambda character: character in ".,;:。、，",
    "n_exclamations": lambda character: character in "!?！？",
    "word_chars": lambda character: character not in " \t\n\x0b\x0c\r",
}
_SHORT_WORD_CHARS = 3
STATISTICS = (
    *_CHARACTER_CLASSES,
    "n_words",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
)


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute and materialize :data:`STATISTICS` for each row of ``docs``, with ``passthrough_cols``.

    Words are split on ASCII whitespace, and characters are code points. Lines are split on line
    feeds and blank lines are ignored; ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words in any word trigram that occurs more than once in the text. A
    null text is treated as empty, and all its statistics are 0.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    counts = map_texts(_compute_statistics, "text", schema, SMALL_CHUNK_BYTES)
    stats_df = docs.select(*passthrough_cols, counts.alias("s")).select(
        *passthrough_cols, "s.*"
    )
    return store_in_small_batches(stats_df, "statistics")


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    counts = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    def to_class_bitmask(character: str) -> int:
        return sum(
            predicate(character) << bit
            for bit, predicate in enumerate(_CHARACTER_CLASSES.values())
        )

    bitmasks = characters(texts.to_pylist(), to_class_bitmask, np.uint8)
    return {
        name: bitmasks.sums(bitmasks.values >> bit & 1)
        for bit, name in enumerate(_CHARACTER_CLASSES)
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    word_ids, vocabulary = words(texts)
    is_short = pc.utf8_length(vocabulary).to_numpy() <= _SHORT_WORD_CHARS
    return {
        "n_words": word_ids.lengths,
        "n_short_words": word_ids.sums(is_short[word_ids.values]),
        "n_distinct_words": word_ids.sums(~_duplicate_mask(word_ids, len(vocabulary))),
        "n_repeat_words": word_ids.sums(
            _repeated_window_mask(word_ids, len(vocabulary))
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_ids, lines = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    is_duplicate = _duplicate_mask(line_ids, len(lines))
    return {
        "n_lines": line_ids.lengths,
        "n_dup_lines": line_ids.sums(is_duplicate),
        "dup_line_chars": line_ids.sums(
            is_duplicate * pc.utf8_length(lines).to_numpy()[line_ids.values]
        ),
    }


def _duplicate_mask(ids: Ragged, vocab_size: int) -> np.ndarray:
    return pd.Index(ids.owners() * vocab_size + ids.values).duplicated()


def _repeated_window_mask(word_ids: Ragged, vocab_size: int) -> np.ndarray:
    """Flag words in repeated trigrams. Trigrams are integer-encoded, not hashed, so this is exact."""
    starts = concat_ranges(word_ids.starts, np.maximum(word_ids.lengths - 2, 0))
    first, second, third = (word_ids.values[starts + offset] for offset in range(3))
    bigram_ids, _ = pd.factorize(
        (word_ids.owners()[starts] * vocab_size + first) * vocab_size + second
    )
    repeated_starts = starts[
        pd.Index(bigram_ids * vocab_size + third).duplicated(keep=False)
    ]
    mask = np.zeros(len(word_ids.values), bool)
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask
