"""Bin-pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the whole corpus is packed at once from its length
histogram, which has at most ``capacity`` rows. The resulting patterns are expanded into slot
ranges, and each piece is assigned a slot by its rank among pieces of the same length. No space is
wasted at partition boundaries, and a task handles only a slice of even the most common length.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.bin_patterns import BinPattern, compute_packing_patterns
from ordermart.llm.storage import SMALL_BATCH_SETTINGS
from ordermart.operators.frames import create_small_df
from ordermart.operators.ordered import MIN_SLICE_ROWS_SETTING, scan_groups
from ordermart.session import session_settings
from ordermart.sources.scratch import materialize

_SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, "
    "per_sequence long, first_sequence long, first_offset long"
)
# Pieces may include their tokens, which take kilobytes per row but compress well.
_WIDE_ROW_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "256",
    "spark.sql.parquet.compression.codec": "zstd",
}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within it, both zero-based.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as returned by
    :func:`ordermart.llm.tokens.tokenize_into_pieces`. A null or out-of-range length raises
    ``ValueError``. Other columns are preserved, and any existing assignment is overwritten. Ties
    in length are broken by ``doc_id`` and ``piece``, and duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    df = pieces.drop("sequence_id", "offset")
    df = df.select(
        "doc_id",
        "piece",
        F.zeroifnull("length").alias("length"),
        F.struct("*").alias("row"),
    )
    with session_settings(spark, _WIDE_ROW_SETTINGS | SMALL_BATCH_SETTINGS):
        df = materialize(df, "pieces")
        ranked = scan_groups(
            df, ["length"], ["doc_id", "piece"], sum_before={"rank": F.lit(1)}
        )

    patterns = compute_packing_patterns(
        dict(df.groupBy("length").count().collect()), capacity
    )
    # Safe to broadcast: there are a few patterns per length, so the size depends only on capacity.
    slots = F.broadcast(
        create_small_df(spark, list(_iter_slot_ranges(patterns)), _SLOT_SCHEMA)
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(slots, join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` in order and their source ``segments``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "transform(parts, p -> struct(p.doc_id, p.piece, p.offset, p.length)) AS segments",
        )
    )


def _iter_slot_ranges(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, sequence_id, offset
            offset += length * per_sequence
        sequence_id += num_sequences
