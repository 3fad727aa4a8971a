"""Bloom filter pruning of non-matching rows before a join's shuffle.

When the join keys are too large to broadcast, a bounded-size Bloom filter is broadcast instead and
applied while scanning the other side. It has no false negatives but allows false positives, so an
exact join must follow. A saturated filter is still correct but prunes fewer rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import join_null_safe, stack

# Maximum number of filter rows, each a 64-bit word. Each key sets three bits in one word.
_WORDS = 1 << 20
_BIT_SHIFTS = (40, 48, 56)


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match ``keys`` on its columns (null-safe), plus some false positives."""
    return _bloom_filter_join(df, keys, "left_semi")


def left_join_sparse(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a null-safe left join optimized for few matches; pruned rows bypass the shuffle."""
    keys = right.select(key)
    joined = join_null_safe(bloom_prefilter(left, keys), right, [key], "left")
    return stack([joined, _bloom_filter_join(left, keys, "left_anti")])


def _bloom_filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Equal numbers only have the same hash if their data types match.
    keys = keys.select(
        [F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns]
    )
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"{key_hash} & {_WORDS - 1}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    bloom = keys.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({mask}) AS _marks")
    )
    return df.join(
        F.broadcast(bloom),
        F.expr(f"({word_index}) = _word AND (({mask}) & ~_marks) = 0"),
        how,
    )
