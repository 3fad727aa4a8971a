-- uses: customer_feature_mart, mart_incremental_refresh
WITH compared AS (
    SELECT
        coalesce(a.user_id, b.user_id) AS user_id,
        coalesce(a.region, b.region) AS region,
        CASE WHEN a.region IS NULL THEN 'added' WHEN b.region IS NULL THEN 'removed' END AS moved,
        concat_ws(
            ',',
            if(a.first_order_ts IS DISTINCT FROM b.first_order_ts, 'first_order_ts', NULL),
            if(a.last_order_ts IS DISTINCT FROM b.last_order_ts, 'last_order_ts', NULL),
            if(a.total_orders <> b.total_orders, 'total_orders', NULL),
            if(a.num_canceled_orders <> b.num_canceled_orders, 'num_canceled_orders', NULL),
            if(a.total_order_costs <> b.total_order_costs, 'total_order_costs', NULL),
            if(a.used_money_transfer <> b.used_money_transfer, 'used_money_transfer', NULL)
        ) AS differing,
        a.total_orders AS old_orders,
        b.total_orders AS new_orders,
        a.total_order_costs AS old_costs,
        b.total_order_costs AS new_costs
    FROM customer_feature_mart AS a
    FULL JOIN mart_incremental_refresh AS b
        ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.region = b.region
)
SELECT
    user_id,
    region,
    coalesce(moved, 'changed') AS change_kind,
    if(moved IS NULL, differing, NULL) AS changed_columns,
    old_orders,
    new_orders,
    old_costs,
    new_costs
FROM compared
WHERE moved IS NOT NULL OR differing <> ''
