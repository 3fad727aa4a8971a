-- uses: placed_orders
SELECT
    region,
    count(*) AS orders,
    avg(order_estimated_delivery_dt - order_purchase_ts::DATE) AS avg_promised_days,
    avg((delay <= 0)::INT) AS kept_share,
    list(delay ORDER BY delay)[ceil(0.95 * count(*))::BIGINT]::INT AS days_to_add
FROM (SELECT *, order_delivered_ts::DATE - order_estimated_delivery_dt AS delay FROM placed_orders)
WHERE order_status = 'Доставлено' AND order_delivered_ts >= order_purchase_ts AND delay IS NOT NULL
GROUP BY region
