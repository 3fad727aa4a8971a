-- uses: mart_incremental_refresh, customer_feature_mart
SELECT
    stage,
    region,
    count(*) AS mart_rows,
    count(user_id) AS total_users,
    sum(total_orders)::BIGINT AS total_orders,
    sum(num_canceled_orders)::BIGINT AS num_canceled_orders,
    sum(total_order_costs) AS total_order_costs,
    max(lifetime_seconds) AS max_lifetime_seconds
FROM (
    SELECT 'initial' AS stage, * FROM customer_feature_mart
    UNION ALL
    SELECT 'refreshed', * FROM mart_incremental_refresh
)
GROUP BY stage, region
