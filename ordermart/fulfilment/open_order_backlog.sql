-- uses: placed_orders
WITH open_days AS (
    SELECT
        *,
        unnest(generate_series(
            order_purchase_ts::DATE,
            (SELECT max(order_purchase_ts)::DATE FROM market_orders),
            INTERVAL 1 DAY
        ))::DATE AS report_date
    FROM placed_orders
    WHERE order_status IS DISTINCT FROM 'Отменено'
        AND (order_status IS DISTINCT FROM 'Доставлено' OR order_delivered_ts IS NOT NULL)
)
SELECT
    region,
    report_date,
    count(*) AS open_orders,
    count(*) FILTER (order_estimated_delivery_dt <= report_date) AS overdue_orders
FROM open_days
WHERE order_delivered_ts IS NULL OR report_date < order_delivered_ts::DATE
GROUP BY 1, 2
