-- The mart as it comes back from its CSV export, which keeps times to the millisecond.
-- uses: customer_feature_mart
SELECT * REPLACE (
    date_trunc('millisecond', first_order_ts) AS first_order_ts,
    date_trunc('millisecond', last_order_ts) AS last_order_ts
)
FROM customer_feature_mart
