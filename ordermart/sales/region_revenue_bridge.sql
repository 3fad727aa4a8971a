-- uses: purchases, delivered_order_cost
WITH quarters AS (
    SELECT
        region,
        date_trunc('quarter', bought)::DATE AS quarter,
        count(DISTINCT user_id) AS customers,
        count(*) AS orders,
        coalesce(sum(total_price), 0) AS revenue,
        orders / customers AS frequency,
        revenue / orders AS cost
    FROM purchases
    LEFT JOIN delivered_order_cost USING (order_id)
    GROUP BY 1, 2
),
calendar AS (
    SELECT
        unnest(generate_series(min(quarter), max(quarter), INTERVAL 3 MONTH))::DATE AS quarter,
        min(quarter) + INTERVAL 1 YEAR AS second_year
    FROM quarters
)
SELECT
    regions.region,
    calendar.quarter,
    coalesce(this.customers, 0) AS customers,
    coalesce(this.orders, 0) AS orders,
    coalesce(this.revenue, 0) AS revenue,
    CASE
        WHEN calendar.quarter < second_year THEN NULL
        WHEN this.orders IS NULL OR was.orders IS NULL
            THEN coalesce(this.revenue, 0) - coalesce(was.revenue, 0)
        ELSE (this.customers - was.customers) * was.frequency * was.cost
    END AS customer_effect,
    CASE WHEN calendar.quarter >= second_year
        THEN coalesce(this.customers * (this.frequency - was.frequency) * was.cost, 0)
    END AS frequency_effect,
    CASE WHEN calendar.quarter >= second_year
        THEN coalesce(this.orders * (this.cost - was.cost), 0)
    END AS order_cost_effect
FROM (SELECT DISTINCT region FROM quarters) AS regions
JOIN calendar ON true
LEFT JOIN quarters AS this
    ON this.region IS NOT DISTINCT FROM regions.region AND this.quarter = calendar.quarter
LEFT JOIN quarters AS was
    ON was.region IS NOT DISTINCT FROM regions.region
    AND was.quarter + INTERVAL 1 YEAR = calendar.quarter
