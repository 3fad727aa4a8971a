"""Analysis of the randomised offer trial: participants, outcomes and treatment effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import days
from ordermart.operators.frames import join_null_safe

# Offers under test, mapped to their values in the assignment log.
TRIAL_OFFERS = {"installments": "рассрочка", "promo": "промокод"}
ARMS = ("test", "control")
FOLLOW_UP_DAYS = 90

_Z_SCORE_95 = 1.96


def get_participants(offers: DataFrame) -> DataFrame:
    """Return each user's earliest valid assignment; prior exposure contaminates later ones."""
    is_valid = F.col("offer").isin(*TRIAL_OFFERS.values()) & F.col("arm").isin(*ARMS)
    valid_assignments = offers.where(is_valid).dropna(subset=["user_id", "assigned_at"])
    earliest = F.min(F.struct("assigned_at", "assignment_id", "offer", "arm")).alias(
        "earliest"
    )
    return (
        valid_assignments.groupBy("user_id")
        .agg(earliest)
        .select("user_id", "earliest.*")
    )


def in_follow_up_window(follow_up_days: int) -> Column:
    """Return a predicate for purchases made after assignment and within ``follow_up_days``."""
    purchased_at = F.col("order_purchase_ts")
    assigned_at = F.col("assigned_at")
    return (purchased_at > assigned_at) & (
        purchased_at <= assigned_at + days(follow_up_days)
    )


def offer_trial_readout(
    offers: DataFrame, priced_purchases: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Estimate each offer's effect on repeat rate and spend, with a 95% confidence interval.

    This is an intention-to-treat analysis: assigned users are included even if they never
    purchased. A statistic is null when an arm is too small to compute it.
    """
    participants = get_participants(offers)
    in_window = in_follow_up_window(follow_up_days)
    purchases = join_null_safe(participants, priced_purchases, ["user_id"]).where(
        in_window
    )
    user_spend = purchases.groupBy("user_id").agg(
        F.zeroifnull(F.sum("total_price")).alias("spent")
    )
    outcomes = participants.join(user_spend, "user_id", "left").selectExpr(
        "offer",
        "arm",
        """stack(2, 'repeat', double(spent IS NOT NULL), 'spend', double(zeroifnull(spent)))
        AS (outcome, value)""",
    )
    test, control = (F.when(F.col("arm") == arm, F.col("value")) for arm in ARMS)
    effect = F.avg(test) - F.avg(control)
    std_error = F.sqrt(
        sum(F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (test, control))
    )
    return outcomes.groupBy("offer", "outcome").agg(
        F.count(test).alias("test_users"),
        F.count(control).alias("control_users"),
        F.avg(test).alias("test_mean"),
        F.avg(control).alias("control_mean"),
        effect.alias("effect"),
        std_error.alias("std_error"),
        (effect - _Z_SCORE_95 * std_error).alias("ci_low"),
        (effect + _Z_SCORE_95 * std_error).alias("ci_high"),
    )
