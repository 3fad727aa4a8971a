-- uses: placed_orders
SELECT
    region,
    date_trunc('month', order_purchase_ts)::DATE AS purchase_month,
    count(*) AS orders,
    avg(took) AS avg_days,
    quantile_cont(took, 0.5) AS median_days,
    quantile_cont(took, 0.9) AS p90_days,
    avg((order_delivered_ts::DATE > order_estimated_delivery_dt)::INT) AS late_share
FROM (
    SELECT *, (epoch_us(order_delivered_ts) - epoch_us(order_purchase_ts)) / 86400e6 AS took
    FROM placed_orders
)
WHERE order_status = 'Доставлено' AND took >= 0
GROUP BY 1, 2
