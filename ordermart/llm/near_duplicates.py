"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

One pass over the texts computes LSH band keys from the full MinHash values and a packed signature
from their low bits. Documents with the same shingle set are deduplicated to one representative.
Representatives that share a band are prefiltered by the similarity estimated from their signatures,
and only the remaining pairs are compared on their full shingle sets. Texts without a candidate
match are never shingled again.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.kernels import SMALL_CHUNK_BYTES, map_texts
from ordermart.llm.linking import (
    Similarity,
    find_connected_components,
    find_shared_buckets,
    join_pair_items,
)
from ordermart.llm.ragged import Ragged, matrix_to_list_array, concat_ranges, words
from ordermart.llm.storage import broadcast_if_small, store, store_in_small_batches
from ordermart.llm.union_find import with_components
from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import release

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, packed array<long>"
)
# A pair at the threshold fails the prefilter only if underestimated by this many standard errors.
_PREFILTER_MARGIN = 5.5


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents whose Jaccard similarity is at least ``threshold``.

    Shingles are ``shingle_words`` words long. The ``permutations`` MinHash values are grouped into
    bands of ``band_rows``, and the signature keeps the low ``bits`` of each. The default false
    negative rate is three per million pairs at a similarity of 0.8, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 256
    band_rows: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.permutations < 64 or self.permutations % 64:
            raise ValueError(
                "permutations must be a positive multiple of 64, to fill whole words"
            )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields one shingle; a null or blank text yields none and matches nothing.
    ``component_id`` is the minimum id in the document's connected component, and ``kept`` is true
    for the document with that id. Rows with the same id share one result, computed from one of their
    texts. Rows with a null id match nothing and are kept.
    """
    sketch = map_texts(
        partial(_compute_sketches, settings=settings),
        "text",
        _SKETCH_SCHEMA,
        SMALL_CHUNK_BYTES,
    )
    sketches = docs.select("doc_id", sketch.alias("s")).select("doc_id", "s.*")
    sketches = store_in_small_batches(sketches, "sketches")
    assignments = _assign_representatives(sketches)
    representatives = assignments.where("doc_id = id").select(
        "id", "fingerprint", "copies"
    )
    signatures = sketches.withColumnRenamed("doc_id", "id").join(
        representatives, ["id", "fingerprint"]
    )
    signatures = store(signatures.dropDuplicates(["id", "fingerprint"]), "signatures")

    members = find_shared_buckets(signatures)
    shingle_sets = _build_candidate_sets(docs, members, settings)
    prefilter = partial(_prefilter_pairs, signatures=signatures, settings=settings)
    components = find_connected_components(
        members, shingle_sets, Similarity(settings.threshold, screen=prefilter)
    )

    labels = with_components(assignments, components).select("doc_id", "component")
    groups = sketches.select("doc_id", "n_shingles").join(labels, "doc_id", "left")
    groups = groups.selectExpr(
        "doc_id", "n_shingles", "nvl(component, doc_id) AS component_id"
    )
    groups = store(
        groups.withColumn("kept", F.expr("doc_id <=> component_id")), "groups"
    )
    release(sketches, assignments, signatures, members, shingle_sets, components)
    return groups


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`near_duplicate_groups`, with all their columns."""
    duplicates = (
        near_duplicate_groups(docs, settings).where("NOT kept").select("doc_id")
    )
    duplicates = broadcast_if_small(duplicates, duplicates)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def estimated_similarity(
    left: Column, right: Column, settings: MinHashSettings
) -> Column:
    """Estimate the Jaccard similarity from two packed signatures.

    A signature stores one bit plane of 64-bit words per retained bit, so two MinHash values differ
    if any plane does. The estimate corrects for unequal values colliding on b bits with
    probability 2**-b.
    """
    words_per_plane = settings.permutations // 64
    num_mismatches = F.lit(0)
    for word in range(words_per_plane):
        mismatch_mask = F.lit(0).cast("long")
        for i in range(word, settings.bits * words_per_plane, words_per_plane):
            mismatch_mask = mismatch_mask.bitwiseOR(left[i].bitwiseXOR(right[i]))
        num_mismatches += F.bit_count(mismatch_mask)
    collision_prob = 2.0**-settings.bits
    return (1 - num_mismatches / settings.permutations - collision_prob) / (
        1 - collision_prob
    )


def _assign_representatives(sketches: DataFrame) -> DataFrame:
    """Map each ``doc_id`` that has shingles to the minimum ``id`` with the same shingle set.

    ``copies`` is the number of documents that share the set.
    """
    fingerprints = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    fingerprints = fingerprints.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint")
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")
    )
    return store(
        join_null_safe(fingerprints, representatives, ["fingerprint"]), "copies"
    )


def _build_candidate_sets(
    docs: DataFrame, members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    candidates = store(members.select("id").distinct(), "candidates")
    texts = docs.selectExpr("doc_id AS id", "text")
    texts = texts.join(broadcast_if_small(candidates, candidates), "id")
    shingles = map_texts(
        lambda chunk: _compute_shingle_sets(chunk, settings.shingle_words).to_arrow(),
        "text",
        "array<long>",
        SMALL_CHUNK_BYTES,
    )
    shingle_sets = store_in_small_batches(
        texts.select("id", shingles.alias("content")), "shingle-sets"
    )
    release(candidates)
    return shingle_sets


def _prefilter_pairs(
    pairs: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    collision_prob = 2.0**-settings.bits
    match_prob = collision_prob + (1 - collision_prob) * settings.threshold
    std_error = math.sqrt(match_prob * (1 - match_prob) / settings.permutations) / (
        1 - collision_prob
    )
    estimate = estimated_similarity(F.col("packed_a"), F.col("packed_b"), settings)
    with_signatures = join_pair_items(pairs, signatures.select("id", "packed"))
    passes_prefilter = estimate >= settings.threshold - _PREFILTER_MARGIN * std_error
    return with_signatures.where(passes_prefilter).select(pairs.columns)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes every output bit depend on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    word_ids, vocabulary = words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        word_ids.values
    ]

    counts = np.maximum(word_ids.lengths - shingle_words + 1, word_ids.lengths > 0)
    shingle_starts = concat_ranges(word_ids.starts, counts)
    text_ends = np.repeat(word_ids.bounds[1:], counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(shingle_words):
        extended = _splitmix64(
            shingles + hashes.take(shingle_starts + offset, mode="clip")
        )
        shingles = np.where(shingle_starts + offset < text_ends, extended, shingles)

    shingle_sets = Ragged.of_lengths(shingles.view(np.int64), counts)
    for row in np.split(shingle_sets.values, shingle_sets.bounds[1:-1]):
        row.sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = (shingle_sets.values[1:] != shingle_sets.values[:-1]) | (
        text_ends[1:] != text_ends[:-1]
    )
    return shingle_sets.where(is_new)


def _compute_minhashes(shingle_sets: Ragged, settings: MinHashSettings) -> np.ndarray:
    """Return each set's minimum hash under every permutation, or zeros for an empty set."""
    rng = np.random.default_rng(settings.seed)
    multipliers, offsets = rng.integers(
        2**32, size=(2, settings.permutations), dtype=np.uint32
    )
    values = shingle_sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(shingle_sets.lengths)
    starts = shingle_sets.starts[non_empty]
    minhashes = np.zeros((len(shingle_sets.starts), settings.permutations), np.uint64)
    permuted = np.empty_like(values)
    for i, (multiplier, offset) in enumerate(zip(multipliers | 1, offsets)):
        np.multiply(values, multiplier, out=permuted)
        permuted += offset
        minhashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return minhashes


def _compute_sketches(texts: pa.Array, settings: MinHashSettings) -> pa.StructArray:
    shingle_sets = _compute_shingle_sets(texts, settings.shingle_words)
    # Rehash to make the low bits independent across permutations; multiplication alone does not.
    salts = np.arange(settings.permutations, dtype=np.uint64) << 32
    minhashes = _splitmix64(_compute_minhashes(shingle_sets, settings) + salts)

    band_count = settings.permutations // settings.band_rows
    banded = minhashes[:, : band_count * settings.band_rows]
    bands = banded.reshape(len(texts), band_count, settings.band_rows).sum(axis=2)
    bit_planes = np.hstack(
        [(minhashes >> bit) & 1 for bit in range(settings.bits)]
    ).astype(np.uint8)
    fingerprints = [
        xxhash.xxh3_128_digest(shingle_sets.values[start:end])
        for start, end in zip(shingle_sets.starts, shingle_sets.bounds[1:])
    ]
    columns = {
        "n_shingles": pa.array(shingle_sets.lengths),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "bands": matrix_to_list_array(bands.view(np.int64)),
        "packed": matrix_to_list_array(np.packbits(bit_planes, axis=1).view(np.int64)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
