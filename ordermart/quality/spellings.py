"""Fuzzy matching to detect misspelled regions, order statuses and payment types.

The mart matches text exactly, so a trailing space creates a separate region and an order with a
lowercase "delivered" status is not counted. This job reports how many rows such variants affect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import join_null_safe, stack
from ordermart.sources.schemas import ORDERS, PAYMENTS, USERS
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace

_CATEGORY_COLUMNS = {"region": USERS, "order_status": ORDERS, "payment_type": PAYMENTS}

# Latin homoglyphs of Cyrillic letters (in either case), then the two accented Cyrillic letters.
# Each maps to the plain Cyrillic letter at the same position in the replacement string.
_HOMOGLYPHS = "abcehkmoptxyёй"
_HOMOGLYPH_REPLACEMENTS = "авсенкмортхуеи"
# A one-letter deletion counts as a distinct value, not a typo, if it is short or not much rarer.
_MIN_REMAINING_LETTERS = 5
_MIN_FREQUENCY_RATIO = 10


def category_near_misses(tables: Marketplace) -> DataFrame:
    """Run :func:`near_misses` on the three categorical columns."""
    return near_misses(
        stack(
            tables.table(table).selectExpr(
                f"'{column}' AS column_name", f"{column} AS value"
            )
            for column, table in _CATEGORY_COLUMNS.items()
        )
    )


def near_misses(values: DataFrame) -> DataFrame:
    """Find each ``value`` that is a likely misspelling of another in the same ``column_name``.

    A value is reported if it equals a more frequent one after normalisation, or a far more frequent
    one with a letter deleted. Both spellings are returned with their row counts.
    """
    counts = (
        values.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    spellings = materialize(
        counts.withColumn("reading", _normalise_text(F.col("value"))), "spellings"
    )
    keys = ["column_name", "reading"]
    most_frequent = F.min(F.struct((-F.col("row_count")).alias("rarity"), "value"))
    canonical = spellings.groupBy(keys).agg(most_frequent.alias("usual"))

    deletion_variants = (
        canonical.where(
            f"-usual.rarity >= {_MIN_FREQUENCY_RATIO} AND length(reading) > {_MIN_REMAINING_LETTERS}"
        )
        .withColumn("place", F.expr("explode(sequence(1, length(reading)))"))
        .where(F.expr("substring(reading, place, 1)").rlike(r"\p{L}"))
        .groupBy(
            "column_name", F.expr("overlay(reading, '', place, 1)").alias("reading")
        )
        .agg(F.min("usual").alias("longer"))
    )
    matched = join_null_safe(
        join_null_safe(spellings, canonical, keys), deletion_variants, keys, "left"
    )
    best_match = F.expr(
        f"if(longer.rarity <= {_MIN_FREQUENCY_RATIO} * usual.rarity, longer, usual)"
    )
    return matched.select(
        *counts.columns,
        best_match.value.alias("usual_value"),
        (-best_match.rarity).alias("usual_row_count"),
    ).where("value != usual_value")


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, strip whitespace and accents, and map homoglyphs to Cyrillic."""
    stripped = F.regexp_replace(F.lower(text), r"[\s\p{Z}\p{M}]", "")
    return F.translate(stripped, _HOMOGLYPHS, _HOMOGLYPH_REPLACEMENTS)
