"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordermart.llm.kernels import (
    SMALL_CHUNK_BYTES,
    iter_chunks,
    sanitize_text,
    release_unused_memory,
)
from ordermart.llm.ragged import Ragged, concat_ranges
from ordermart.workers import ship_package_to_executors

TOKEN_TYPE = np.dtype("<u4")

# Python workers run outside the executor heap and use many times these sizes while encoding.
_VOCABULARY_CHUNK_BYTES = 1 << 22
_WORD_CACHE_BYTES = 1 << 22
_ENCODER_CHUNK_BYTES = 1 << 15
_WORDS_PER_ENCODER_INPUT = 256
# Leading bytes of UTF-8 sequences that may be whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# These characters always start a new token when they follow a letter.
_WORD_ENDS = ".,\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of at most ``max_tokens``.

    Columns: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Only documents over the limit are split,
    and only their first piece may be short. A null or empty text yields just ``eos_id``. Each row is
    a separate document, even if its id is null or duplicated. ``tokenizer_path`` points to a
    ``tokenizers`` library file, which only needs to exist on the driver.
    """
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"], _VOCABULARY_CHUNK_BYTES):
                chunk = batch[rows]
                for encoded_rows, ids in _get_encoder(definition.value).encode(
                    chunk["text"]
                ):
                    yield _split_into_pieces(
                        chunk["doc_id"][encoded_rows], ids, max_tokens, eos_id
                    )
                release_unused_memory()

    texts = docs.select(
        docs["doc_id"].cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Byte-level BPE never merges across the space that starts a word or from a letter into
    punctuation, and its token byte lengths sum to the text's. Other tokenizer types encode whole
    texts without caching. The cache is reset once it exceeds a fixed size.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget_words()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Encode texts in chunks, yielding each chunk's row slice and token ids."""
        if not self._by_word:
            for rows in iter_chunks(texts, _ENCODER_CHUNK_BYTES):
                yield rows, self._encode_whole(texts[rows])
            return
        chunks = [
            (rows, _split_into_words(texts[rows]))
            for rows in iter_chunks(texts, SMALL_CHUNK_BYTES)
        ]
        word_indices, token_table = self._look_up([words.values for _, words in chunks])
        tokens_per_word = token_table.lengths
        for rows, words in chunks:
            chunk_indices, word_indices = np.split(word_indices, [len(words.values)])
            counts = tokens_per_word[chunk_indices]
            ids = token_table.values[
                concat_ranges(token_table.starts[chunk_indices], counts)
            ]
            yield rows, Ragged.of_lengths(
                ids, Ragged(counts, words.offsets.to_numpy()).sums(counts)
            )

    def _look_up(self, words: list[pa.Array]) -> tuple[np.ndarray, Ragged]:
        """Return each word's index into a token id table, and the table. Only cache misses are encoded."""
        cached_words, cached_ids = self._known
        # Cached words are distinct and come first, so their indices stay the same.
        encoded = (
            pa.chunked_array([cached_words, *words])
            .dictionary_encode()
            .combine_chunks()
        )
        new_words = encoded.dictionary[len(cached_words) :]
        batches = iter_chunks(new_words, _ENCODER_CHUNK_BYTES)
        ids = Ragged.stacked(
            [cached_ids, *(self._encode_words(new_words[rows]) for rows in batches)]
        )
        self._known = encoded.dictionary, ids
        if encoded.dictionary.nbytes > _WORD_CACHE_BYTES:
            self._forget_words()
        return encoded.indices.to_numpy()[len(cached_words) :], ids

    def _forget_words(self) -> None:
        # Seed the cache with one word so there is a vocabulary even if all texts are empty.
        space = pa.array([" "], pa.large_string())
        self._known = space, self._encode_whole(space)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode many words per tokenizer input, then split the ids by word using byte offsets."""
        data = _to_utf8_bytes(words)
        is_input_start = ~_word_start_mask(data.values)[data.starts] | (
            data.lengths < 2
        )
        is_input_start[::_WORDS_PER_ENCODER_INPUT] = True
        inputs = _to_string_array(
            data.values, np.append(data.starts[is_input_start], data.bounds[-1])
        )
        ids = self._encode_whole(inputs).values
        return Ragged(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), data.bounds, "right"),
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_TYPE
        )
        return Ragged.of_lengths(ids, np.fromiter(map(len, encodings), np.int64))


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_are_safe = all(
        token["content"].isascii()
        and set(token["content"]).isdisjoint(f" {_WORD_ENDS}")
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and added_tokens_are_safe
    )


def _split_into_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text into segments that yield the same token ids encoded separately or together."""
    data = _to_utf8_bytes(texts)
    is_boundary = np.append(_word_start_mask(data.values), False)
    for delimiter in _WORD_ENDS.encode():
        prev_positions = np.flatnonzero(data.values[1:] == delimiter)
        is_boundary[prev_positions + 1] = _IS_LETTER[data.values[prev_positions]]
    is_boundary[data.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    words = _to_string_array(data.values, boundaries)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(boundaries, data.bounds), words
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag each space that is guaranteed to be followed by a non-whitespace character."""
    mask = np.zeros(len(data), bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_positions] = ~_MAY_BE_SPACE[data[space_positions + 1]]
    return mask


def _to_utf8_bytes(texts: pa.Array) -> Ragged:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def _to_string_array(
    data: np.ndarray, bounds: np.ndarray, arrow_type: pa.DataType = pa.large_string()
) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(bounds) - 1, buffers)


def _split_into_pieces(
    doc_ids: pa.Array, ids: Ragged, max_tokens: int, eos_id: int
) -> pa.RecordBatch:
    ids_with_eos = Ragged.of_lengths(
        np.insert(ids.values, ids.bounds[1:], eos_id), ids.lengths + 1
    )
    piece_counts = -(-ids_with_eos.lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        ids_with_eos.lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    pieces = Ragged.of_lengths(ids_with_eos.values, ends - starts)
    serialized_ids = _to_string_array(
        pieces.values, pieces.bounds * TOKEN_TYPE.itemsize, pa.large_binary()
    )
    return pa.record_batch(
        {
            "doc_id": pc.take(doc_ids, doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids": serialized_ids.cast(pa.binary()),
        }
    )
