-- uses: placed_orders
WITH covered AS (
    SELECT
        region,
        user_id,
        order_purchase_ts::DATE AS bought,
        max(bought) OVER () AS last_day,
        unnest(range(30))::INT AS age
    FROM placed_orders
    WHERE user_id IS NOT NULL AND order_purchase_ts IS NOT NULL
)
SELECT
    region,
    bought + age AS report_date,
    count(DISTINCT user_id) FILTER (age < 1) AS active_1d,
    count(DISTINCT user_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d
FROM covered
WHERE report_date <= last_day
GROUP BY 1, 2
