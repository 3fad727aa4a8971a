-- uses: order_changes_merge as market_orders, customer_feature_mart
SELECT * FROM customer_feature_mart
