"""Uplift model: the per-customer treatment effect of an instalment plan or a promo code.

Effects are estimated from the randomised trial only. Observed payment choices cannot identify them,
because a large basket can prompt a plan just as a plan can prompt a large basket. Two outcomes are
compared between the arms: whether a participant purchased again and, if so, their log order cost.

A customer's effect is the offer's average treatment effect plus, for each covariate, the deviation
from it among participants who had the same value at assignment. Each term is shrunk according to
its sampling variance (Efron and Morris, 1975), down to zero if it is not statistically significant.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.customers.purchases import get_priced_purchases
from ordermart.customers.trials import (
    ARMS,
    FOLLOW_UP_DAYS,
    TRIAL_OFFERS,
    in_follow_up_window,
    get_participants,
)
from ordermart.functions.orders import LOW_RATING
from ordermart.mart.orders import with_rating
from ordermart.operators.frames import join_null_safe, overall
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace
from ordermart.sources.versions import store_table

# Assumed cost of granting each offer, as a fraction of the order cost.
OFFER_COSTS = {"installments": 0.04, "promo": 0.10}

_OUTCOMES = ("repeat", "log_cost")
_COVARIATES = {
    "region": "history.region",
    "returning": "history.orders > 1",
    "spends_much": "history.log_cost > typical_log_cost",
    "dissatisfied": f"history.rating <= {LOW_RATING}",
    "used_installments": "history.installments = 1",
    "used_promo": "history.promo = 1",
}
# Differences within this many standard errors are treated as noise.
_NOISE_THRESHOLD = 2
# Prior weight, in orders, for shrinking a customer's log order cost towards the global average.
_PRIOR_ORDERS = 2


def offer_uplift(
    tables: Marketplace,
    location: str,
    follow_up_days: int = FOLLOW_UP_DAYS,
    offer_costs: Mapping[str, float] = OFFER_COSTS,
) -> DataFrame:
    """Return each customer's baseline order cost and repeat probability, uplifts and best offer.

    An offer's gain is the expected next-order revenue with the offer, net of its cost, minus the
    baseline revenue. ``best_offer`` is 'none' if no gain is positive, which holds for everyone when
    there is no trial data. The baseline probability is the repeat rate of the control arms. The
    fitted effects are stored at ``location``.
    """
    purchases = with_rating(get_priced_purchases(tables), tables.reviews).select(
        "user_id",
        "region",
        "order_purchase_ts",
        F.ln("total_price").alias("log_cost"),
        F.col("avg_review_score").alias("rating"),
        F.col("used_installments_in_order").alias("installments"),
        F.col("used_promo_in_order").alias("promo"),
    )
    purchases = materialize(purchases, "purchases")
    global_stats = {
        "typical_log_cost": F.lit(
            purchases.agg(F.zeroifnull(F.avg("log_cost"))).first()[0]
        )
    }

    trial = _compute_trial_outcomes(
        get_participants(tables.offers), purchases, follow_up_days
    )
    trial = materialize(trial.withColumns(global_stats), "trial")
    effects = store_table(_estimate_effect_terms(trial), location)

    customers = (
        purchases.groupBy("user_id")
        .agg(_aggregate_history(F.lit(True)))
        .withColumns(global_stats)
    )
    baseline_prob = (
        trial.where("arm = 'control'").agg(F.zeroifnull(F.avg("repeat"))).first()[0]
    )
    return _choose_offers(_with_effects(customers, effects), baseline_prob, offer_costs)


def _aggregate_history(condition: Column) -> Column:
    """Aggregate a customer's purchases that match ``condition`` into a ``history`` struct."""

    def masked_col(name: str) -> Column:
        return F.when(condition, F.col(name))

    return F.struct(
        F.max(F.when(condition, F.struct("order_purchase_ts", "region"))).region.alias(
            "region"
        ),
        F.count_if(condition).alias("orders"),
        F.count(masked_col("log_cost")).alias("priced_orders"),
        *(F.avg(masked_col(name)).alias(name) for name in ("log_cost", "rating")),
        *(F.max(masked_col(name)).alias(name) for name in ("installments", "promo")),
    ).alias("history")


def _compute_trial_outcomes(
    participants: DataFrame, purchases: DataFrame, follow_up_days: int
) -> DataFrame:
    """Return each participant's history up to assignment and outcomes in the follow-up window."""
    in_follow_up = in_follow_up_window(follow_up_days)
    buyers = join_null_safe(purchases, participants, ["user_id"]).groupBy("user_id")
    buyers = buyers.agg(
        _aggregate_history(F.expr("order_purchase_ts <= assigned_at")),
        F.bool_or(in_follow_up).alias("repeat"),
        F.avg(F.when(in_follow_up, F.col("log_cost"))).alias("log_cost"),
    )
    trial = participants.join(buyers, "user_id", "left")
    return trial.withColumn("repeat", F.expr("if(repeat, 1D, 0D)"))


def _unpivot_covariates(df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', string({sql})" for name, sql in _COVARIATES.items()
    )
    return df.selectExpr(
        "*", f"stack({len(_COVARIATES)}, {stack_args}) AS (trait, segment)"
    )


def _compute_arm_differences(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Return the difference in means, treatment minus control, per group.

    The sampling variance of the difference is the outcome's ``variance`` divided by ``size``.
    """
    treated, control = (F.when(F.col("arm") == arm, F.col("value")) for arm in ARMS)
    differences = outcomes.groupBy("offer", "outcome", *keys).agg(
        (F.avg(treated) - F.avg(control)).alias("difference"),
        F.try_divide(
            F.count(treated) * F.count(control).cast("double"), F.count("value")
        ).alias("size"),
        F.var_samp("value").alias("variance"),
    )
    return differences.where("difference IS NOT NULL")


def _estimate_effect_terms(trial: DataFrame) -> DataFrame:
    """Estimate a ``term`` per offer, outcome, trait and segment; overall terms have a null trait."""
    stack_args = ", ".join(f"'{name}', {name}" for name in _OUTCOMES)
    outcomes = trial.selectExpr(
        "*", f"stack({len(_OUTCOMES)}, {stack_args}) AS (outcome, value)"
    )
    overall_effects = materialize(_compute_arm_differences(outcomes), "effects")
    shrinkage = f"1 - least(1, try_divide({_NOISE_THRESHOLD**2} * variance, size * difference * difference))"

    segments = _compute_arm_differences(
        _unpivot_covariates(outcomes), "trait", "segment"
    ).drop("variance")
    overall_stats = overall_effects.selectExpr(
        "offer", "outcome", "difference AS overall", "variance"
    )
    segments = segments.join(
        overall_stats.where("variance > 0"), ["offer", "outcome"]
    ).withColumns(
        {
            "deviation": F.expr("difference - overall"),
            "precision": F.expr("size / variance"),
        }
    )
    segments = materialize(segments, "segments")
    # Between-segment effect variance per covariate (DerSimonian and Laird, 1986), in excess of noise.
    group_keys = ["offer", "outcome", "trait"]
    heterogeneity = segments.groupBy(group_keys).agg(
        F.count("*").alias("segments"),
        F.expr(f"""greatest(0, try_divide(
                sum(precision * deviation * deviation)
                    - (count(*) - 1) - {_NOISE_THRESHOLD} * sqrt(2 * (count(*) - 1)),
                sum(precision) - sum(precision * precision) / sum(precision)
            )) AS spread"""),
    )
    segment_terms = segments.join(
        heterogeneity.where("segments > 1"), group_keys
    ).selectExpr(
        *group_keys, "segment", "deviation * spread / (spread + 1 / precision) AS term"
    )
    overall_terms = overall_effects.selectExpr(
        "offer", "outcome", f"difference * ({shrinkage}) AS term"
    )
    return segment_terms.unionByName(overall_terms, allowMissingColumns=True)


def _with_effects(customers: DataFrame, effects: DataFrame) -> DataFrame:
    """Return each customer's region, expected order ``cost`` and effect per offer and outcome."""
    sums = {
        f"{offer}_{outcome}": F.expr(
            f"zeroifnull(sum(term) FILTER (WHERE offer = '{source_name}' AND outcome = '{outcome}'))"
        )
        for offer, source_name in TRIAL_OFFERS.items()
        for outcome in _OUTCOMES
    }
    history_weight = (
        f"history.priced_orders / (history.priced_orders + {_PRIOR_ORDERS})"
    )
    cost = f"exp(typical_log_cost + {history_weight} * zeroifnull(history.log_cost - typical_log_cost))"
    covariates = _unpivot_covariates(
        customers.selectExpr("*", "history.region", f"{cost} AS cost")
    )
    overall_terms = effects.where("trait IS NULL")
    return (
        join_null_safe(
            covariates, effects.where("term != 0"), ["trait", "segment"], "left"
        )
        .groupBy("user_id", "region", "cost")
        .agg(*(total.alias(name) for name, total in sums.items()))
        .withColumns(
            {
                name: F.col(name) + overall(overall_terms, total)
                for name, total in sums.items()
            }
        )
    )


def _choose_offers(
    customers: DataFrame, baseline_prob: float, offer_costs: Mapping[str, float]
) -> DataFrame:
    baseline_cost = F.col("cost")
    candidates = [F.struct(F.lit(0.0).alias("gain"), F.lit("none").alias("offer"))]
    uplifts = []
    for offer in TRIAL_OFFERS:
        treated_cost = baseline_cost * F.exp(f"{offer}_log_cost")
        treated_prob = F.least(
            F.greatest(baseline_prob + F.col(f"{offer}_repeat"), F.lit(0.0)), F.lit(1.0)
        )
        gain = (
            treated_prob * treated_cost * (1 - offer_costs[offer])
            - baseline_prob * baseline_cost
        )
        candidates.append(
            F.when(gain > 0, F.struct(gain.alias("gain"), F.lit(offer).alias("offer")))
        )
        uplifts += [
            (treated_cost - baseline_cost).alias(f"{offer}_cost_uplift"),
            (treated_prob - baseline_prob).alias(f"{offer}_repeat_uplift"),
        ]
    best = F.greatest(*candidates)
    return customers.select(
        "user_id",
        "region",
        baseline_cost.alias("baseline_order_cost"),
        F.lit(baseline_prob).alias("baseline_repeat_probability"),
        *uplifts,
        best.offer.alias("best_offer"),
        best.gain.alias("expected_gain"),
    )
