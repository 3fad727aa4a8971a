"""Helpers for running this package's vectorised kernels in the executors' Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ordermart.workers import ship_package_to_executors

CHUNK_BYTES = 1 << 21
# Kernels allocate dozens of times the chunk size, and workers retain some of it in later steps.
SMALL_CHUNK_BYTES = 1 << 18


def sanitize_text(text: Column | str) -> Column:
    """Prepare kernel input by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` to bound kernel memory. Texts are never split."""
    byte_lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(byte_lengths) - byte_lengths) // chunk_bytes
    starts = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()]
    return map(slice, starts, [*starts[1:], len(texts)])


def release_unused_memory() -> None:
    """Return unused Arrow pool memory to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of whole texts in an Arrow UDF, producing one value per text."""
    ship_package_to_executors(SparkSession.active())

    def apply_kernel(texts: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [kernel(texts[rows]) for rows in iter_chunks(texts, chunk_bytes)]
        )
        release_unused_memory()
        return result

    return F.arrow_udf(apply_kernel, return_type)(sanitize_text(text))
