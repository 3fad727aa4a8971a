"""Referential integrity, duplicate row and value range checks on the source tables.

Raw rows are never joined. Each row is mapped to counters keyed by order or buyer id, which are
summed per id across tables. An id with rows on only one side of a relationship is a violation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import stack, sum_by
from ordermart.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS, USERS
from ordermart.sources.tables import Marketplace

# Child tables of orders, each mapped to its value rule's name and the predicate for valid rows.
_CHILD_TABLES = {
    ITEMS: ("bad_price", "price > 0"),
    PAYMENTS: ("bad_installments", "payment_installments >= 1"),
    REVIEWS: ("bad_score", "review_score BETWEEN 1 AND 5"),
}

# (table, rule) -> SQL for the violating rows per id. A column named after a table is its row count.
_ORDER_RULES = {
    (ORDERS, "no_items"): f"if({ITEMS} IS NULL, {ORDERS}, 0)",
    (ORDERS, "no_payment"): f"if({PAYMENTS} IS NULL, {ORDERS}, 0)",
    **{
        (table, "unknown_order"): f"if({ORDERS} IS NULL, {table}, 0)"
        for table in _CHILD_TABLES
    },
    **{(table, rule): rule for table, (rule, _) in _CHILD_TABLES.items()},
}
_BUYER_RULES = {
    (ORDERS, "unknown_buyer"): f"if({USERS} IS NULL, {ORDERS}, 0)",
    (ORDERS, "shared_buyer"): f"if(buyer_id IS NOT NULL AND {ORDERS} > 1, {ORDERS}, 0)",
    (USERS, "null_user"): "null_user",
    (USERS, "null_region"): "null_region",
    (USERS, "no_order"): f"if({ORDERS} IS NULL, {USERS}, 0)",
}


def source_integrity_audit(tables: Marketplace) -> DataFrame:
    """Count the violating rows per table and rule, including rules with no violations."""
    tables.verify()
    return stack(
        [
            _evaluate_rules(_counts_per_order(tables), _ORDER_RULES),
            _evaluate_rules(_counts_per_buyer(tables), _BUYER_RULES),
            *(
                _count_duplicate_rows(tables.table(name), name)
                for name in _CHILD_TABLES
            ),
            _count_tied_payments(tables.payments),
        ]
    )


def _counts_per_order(tables: Marketplace) -> DataFrame:
    counts = [tables.orders.selectExpr("order_id", f"1 AS {ORDERS}")]
    for name, (rule, is_valid) in _CHILD_TABLES.items():
        count_exprs = (f"1 AS {name}", f"if({is_valid}, 0, 1) AS {rule}")
        counts.append(tables.table(name).selectExpr("order_id", *count_exprs))
    return sum_by(stack(counts), "order_id")


def _counts_per_buyer(tables: Marketplace) -> DataFrame:
    orders = tables.orders.selectExpr("buyer_id", f"1 AS {ORDERS}")
    users = tables.users.selectExpr(
        "buyer_id",
        f"1 AS {USERS}",
        "int(user_id IS NULL) AS null_user",
        "int(region IS NULL) AS null_region",
    )
    return sum_by(stack([orders, users]), "buyer_id")


def _count_duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    counts = df.groupBy(df.columns).agg(F.count("*").alias(table_name))
    return _evaluate_rules(counts, {(table_name, "repeated_row"): f"{table_name} - 1"})


def _count_tied_payments(payments: DataFrame) -> DataFrame:
    counts = payments.groupBy("order_id", "payment_sequential").agg(
        F.count("*").alias(PAYMENTS)
    )
    is_tie = (
        f"order_id IS NOT NULL AND payment_sequential IS NOT NULL AND {PAYMENTS} > 1"
    )
    return _evaluate_rules(
        counts, {(PAYMENTS, "tied_sequence"): f"if({is_tie}, {PAYMENTS}, 0)"}
    )


def _evaluate_rules(counts: DataFrame, rules: dict[tuple[str, str], str]) -> DataFrame:
    findings_sql = ", ".join(f"""struct(
            '{table}' AS table_name,
            '{rule}' AS rule,
            zeroifnull(sum({bad_rows})) AS bad_rows,
            zeroifnull(sum({table})) AS total_rows
        )""" for (table, rule), bad_rows in rules.items())
    return counts.selectExpr(f"array({findings_sql}) AS findings").selectExpr(
        "inline(findings)"
    )
