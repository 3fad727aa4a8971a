"""Column expressions for flags, monetary sums, ratios and banding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.config import Bands

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_money(amount: Column | str) -> Column:
    """Sum the monetary amounts in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    if isinstance(numerator, str):
        numerator = F.col(numerator)
    return F.try_divide(numerator.cast("double"), denominator)


def band_label(value: Column, bands: Bands) -> Column:
    """Return the label of the band containing the value. Nulls map to the lowest band."""
    label = F.lit(bands.labels[0])
    for upper_bound, next_label in zip(bands.upper_bounds, bands.labels[1:]):
        label = F.when(value > upper_bound, next_label).otherwise(label)
    return label
