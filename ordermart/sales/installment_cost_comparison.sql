-- uses: placed_orders, delivered_order_cost
WITH plans AS (
    SELECT order_id, max(payment_installments) AS longest FROM order_payments GROUP BY order_id
),
bands AS (
    SELECT
        region,
        CASE
            WHEN longest BETWEEN 2 AND 3 THEN '2-3'
            WHEN longest BETWEEN 4 AND 6 THEN '4-6'
            WHEN longest BETWEEN 7 AND 12 THEN '7-12'
            WHEN longest > 12 THEN '13+'
            ELSE 'full'
        END AS plan_band,
        count(*) AS orders,
        avg(total_price) AS avg_cost,
        median(total_price::DOUBLE) AS median_cost
    FROM delivered_order_cost
    JOIN plans USING (order_id)
    JOIN placed_orders USING (order_id)
    WHERE total_price IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    avg_cost / nullif(max(avg_cost) FILTER (plan_band = 'full') OVER (PARTITION BY region), 0)
        AS times_full
FROM bands
