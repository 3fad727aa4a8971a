"""Business rules for order statuses, payments, review scores and customer segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.config import ORDER_SEGMENTS, DEFAULT_MART_CONFIG, Bands, MartConfig
from ordermart.functions.numbers import band_label, flag, ratio

LOW_RATING = 2


def is_delivered(config: MartConfig = DEFAULT_MART_CONFIG) -> Column:
    """Return whether the order status exactly matches the delivered status."""
    return F.col("order_status") == config.delivered_status


def is_canceled(config: MartConfig = DEFAULT_MART_CONFIG) -> Column:
    """Return whether the order status exactly matches the cancelled status."""
    return F.col("order_status") == config.canceled_status


def is_closed(config: MartConfig = DEFAULT_MART_CONFIG) -> Column:
    """Return whether the order is delivered or cancelled."""
    return F.col("order_status").isin(config.delivered_status, config.canceled_status)


def payment_sort_key() -> Column:
    """Return a key that sorts payments by sequence number, then type, with nulls last in both."""
    return F.expr("""struct(
            payment_sequential IS NULL AS unnumbered, payment_sequential,
            payment_type IS NULL AS untyped, payment_type
        )""")


def first_payment_type() -> Column:
    """Return an aggregate that selects the type of an order's first payment."""
    return F.min(payment_sort_key())["payment_type"]


def first_payment_is(payment_type: str) -> Column:
    """Return an aggregate that checks whether an order's first payment has the given type.

    Each payment is encoded as one integer: its sequence number, then whether its type is less
    than, equal to or greater than ``payment_type``. An integer minimum runs as a hash aggregate,
    whereas :func:`first_payment_type` requires a sort aggregate.
    """
    less, equal, greater, radix = 0, 1, 2, 3
    actual = F.col("payment_type")
    rank = (
        F.when(actual < payment_type, less)
        .when(actual == payment_type, equal)
        .otherwise(greater)
    )
    sequence_number = F.coalesce("payment_sequential", F.lit(2**31))
    return F.pmod(F.min(sequence_number * radix + rank), radix) == equal


def used_promo(config: MartConfig = DEFAULT_MART_CONFIG) -> Column:
    """Aggregate an order's payments to 1 if any is a promo code, else 0."""
    return F.max(flag(F.col("payment_type") == config.promo_type))


def used_installments() -> Column:
    """Aggregate an order's payments to 1 if any has multiple instalments, else 0."""
    return flag(F.max("payment_installments") > 1)


def score_is_inflated(config: MartConfig = DEFAULT_MART_CONFIG) -> Column:
    """Return whether the review score exceeds the maximum, meaning it used the wrong scale."""
    return F.col("review_score") > config.max_score


def repaired_score(config: MartConfig = DEFAULT_MART_CONFIG) -> Column:
    """Return the review score, rescaled once by integer division if inflated (47 becomes 4)."""
    rescaled_score = F.expr(f"int(review_score div {int(config.score_divisor)})")
    return F.when(score_is_inflated(config), rescaled_score).otherwise(
        F.col("review_score")
    )


def order_segment(
    count_col: str = "total_orders", segments: Bands = ORDER_SEGMENTS
) -> Column:
    """Return the customer segment for the order count in ``count_col``."""
    return band_label(F.col(count_col), segments)


def cost_per_order() -> Column:
    """Divide a mart row's total spend by its order count, which includes cancelled orders."""
    return ratio("total_order_costs", "total_orders")
