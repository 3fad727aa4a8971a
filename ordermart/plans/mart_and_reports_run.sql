-- uses: customer_feature_mart, frequency_segments, top_customers, region_stats, monthly_cohorts
WITH totals (output, row_count, users, orders, costs) AS (
    SELECT 'customer_feature_mart', count(*), count(user_id), sum(total_orders), sum(avg_order_cost)
    FROM customer_feature_mart
    UNION ALL
    SELECT 'frequency_segments', count(*), sum(total_users), NULL, sum(avg_costs)
    FROM frequency_segments
    UNION ALL
    SELECT 'top_customers', count(*), count(user_id), sum(total_orders), sum(avg_order_cost)
    FROM top_customers
    UNION ALL
    SELECT 'region_stats', count(*), sum(total_users), sum(total_orders), sum(avg_costs_per_order)
    FROM region_stats
    UNION ALL
    SELECT 'monthly_cohorts', count(*), sum(total_users), sum(total_orders), sum(avg_costs)
    FROM monthly_cohorts
)
SELECT
    output,
    row_count,
    coalesce(users, 0)::BIGINT AS total_users,
    if(output = 'frequency_segments', NULL, coalesce(orders, 0))::BIGINT AS total_orders,
    coalesce(costs, 0)::DOUBLE AS cost_checksum
FROM totals
