"""A salted many-to-many join for keys that may be skewed on both sides.

Adaptive query execution (AQE) detects skew by input size, so it misses a key whose few megabytes
fan out into billions of rows. Here such a key's rows on one side are salted into blocks, the other
side's rows are replicated for each block, and the block number becomes part of the join key. No
replicated row then matches more than about ``BLOCK_ROWS`` rows, so input size reflects the join's
cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.scratch import materialize

BLOCK_ROWS = 64


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys with more than ``BLOCK_ROWS`` rows, each with its number of ``blocks``."""
    block_count = F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")
    return materialize(df.groupBy(key).agg(block_count).where("blocks > 1"), "crowded")


def with_block_counts(df: DataFrame, skewed_keys: DataFrame, key: str) -> DataFrame:
    """Add a ``blocks`` column with each key's block count, which is 1 for non-skewed keys."""
    return df.join(skewed_keys, key, "left").fillna({"blocks": 1})


def salted_join(left: DataFrame, right: DataFrame, key: str, deal_by: str) -> DataFrame:
    """Inner join on ``key``, replicating ``left`` and salting ``right`` by a hash of ``deal_by``.

    Both inputs need the ``blocks`` column added by :func:`with_block_counts`.
    """
    replicated = left.withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    salted = right.withColumn("block", F.pmod(F.hash(deal_by), F.col("blocks"))).drop(
        "blocks"
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode and could trigger a broadcast.
    return replicated.join(salted.hint("merge"), [key, "block"]).drop("block")
