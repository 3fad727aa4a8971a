SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id AS last_change_id
FROM (FROM market_orders UNION ALL BY NAME FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
    AND is_deleted IS NOT TRUE
