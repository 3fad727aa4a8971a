-- uses: frequency_segments, region_stats, segmented_mart, customer_feature_mart
WITH ranked AS (
    SELECT
        row_number() OVER (ORDER BY avg_order_cost DESC, user_id NULLS LAST, region) AS place,
        * EXCLUDE (first_order_ts, last_order_ts)
    FROM customer_feature_mart
    WHERE total_orders >= 5
    QUALIFY place <= 25
),
cohorts AS (
    SELECT
        month(first_order_ts) AS month,
        count(DISTINCT user_id) AS total_users,
        sum(total_orders) AS total_orders,
        avg(cost_per_order) AS avg_costs,
        avg(avg_order_rating) AS avg_rating,
        sum(used_money_transfer) / nullif(total_users, 0) AS money_transfer_ratio,
        avg(lifetime_seconds) AS avg_lifetime_seconds
    FROM segmented_mart
    WHERE year(first_order_ts) = 2024
    GROUP BY 1
)
SELECT 'top_customers' AS report, place::VARCHAR AS row_key, measure, value, user_id, region
FROM ranked UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (place, user_id, region))))
UNION ALL
SELECT 'frequency_segments', segment, measure, value, NULL, NULL
FROM frequency_segments UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (segment))))
UNION ALL
SELECT 'region_stats', region, measure, value, NULL, NULL
FROM region_stats UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (region))))
UNION ALL
SELECT 'monthly_cohorts', month::VARCHAR, measure, value, NULL, NULL
FROM cohorts UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (month))))
