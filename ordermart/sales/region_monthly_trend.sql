-- uses: placed_orders, delivered_order_cost
WITH dated AS (
    SELECT *, date_trunc('month', order_purchase_ts)::DATE AS month
    FROM placed_orders
    LEFT JOIN delivered_order_cost USING (order_id)
    WHERE order_purchase_ts IS NOT NULL
),
calendar AS (
    SELECT
        region,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE
            AS purchase_month
    FROM (SELECT DISTINCT region FROM dated)
),
monthly AS (
    SELECT
        calendar.region,
        purchase_month,
        count(order_id) AS orders,
        count(*) FILTER (order_status = 'Отменено') AS canceled_orders,
        coalesce(sum(total_price), 0) AS revenue
    FROM calendar
    LEFT JOIN dated ON dated.region IS NOT DISTINCT FROM calendar.region AND month = purchase_month
    GROUP BY 1, 2
)
SELECT
    *,
    revenue / nullif(lag(revenue, 1) OVER in_order, 0) - 1 AS month_growth,
    revenue / nullif(lag(revenue, 12) OVER in_order, 0) - 1 AS year_growth
FROM monthly
WINDOW in_order AS (PARTITION BY region ORDER BY purchase_month)
