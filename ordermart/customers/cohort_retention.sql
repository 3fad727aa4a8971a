-- uses: purchases, delivered_order_cost
WITH people AS (
    SELECT
        user_id,
        date_trunc('month', bought)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM purchases
    WHERE order_no = 1
),
months AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, bought)::INT AS months_since,
        cohort_users,
        count(DISTINCT user_id) AS active_users,
        count(*) AS orders,
        active_users / cohort_users AS retention,
        coalesce(sum(total_price), 0) AS revenue
    FROM purchases
    JOIN people USING (user_id)
    LEFT JOIN delivered_order_cost USING (order_id)
    GROUP BY 1, 2, 3
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_users
        AS cumulative_revenue_per_user
FROM months
