-- The mean cost is worked out in whole cents, because DuckDB divides decimals as doubles.
-- uses: counted_order_rollup, user_cancellations, user_transfer_flag
WITH customers AS (
    SELECT
        counted.*,
        coalesce(num_canceled_orders, 0) AS cancellations,
        used_money_transfer,
        (coalesce(total_order_costs, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM counted_order_rollup AS counted
    LEFT JOIN user_cancellations USING (user_id, region)
    LEFT JOIN user_transfer_flag USING (user_id, region)
)
SELECT
    user_id,
    region,
    first_order_ts,
    last_order_ts,
    lifetime_seconds,
    total_orders,
    avg_order_rating,
    num_orders_with_rating,
    cancellations AS num_canceled_orders,
    cancellations / total_orders AS canceled_orders_ratio,
    coalesce(total_order_costs, 0)::DECIMAL(18, 2) AS total_order_costs,
    (
        (sign(cents) * ((2 * abs(cents) + priced_orders) // (2 * greatest(priced_orders, 1))))
            ::DECIMAL(30, 0) * 0.01
    )::DECIMAL(18, 2) AS avg_order_cost,
    num_installment_orders,
    num_orders_with_promo,
    used_money_transfer,
    (num_installment_orders > 0)::INT AS used_installments,
    (cancellations > 0)::INT AS used_cancel
FROM customers
