-- uses: purchases, delivered_order_cost
SELECT
    order_id,
    user_id,
    order_no,
    (epoch_us(bought) - epoch_us(lag(bought) OVER history)) / 1e6 AS seconds_since_previous,
    if(order_no > 1, region IS DISTINCT FROM lag(region) OVER history, NULL) AS region_changed,
    count(*) OVER (
        PARTITION BY user_id ORDER BY bought
        RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS orders_prior_90d,
    coalesce(sum(total_price) OVER history, 0) AS cost_so_far
FROM purchases
LEFT JOIN delivered_order_cost USING (order_id)
WINDOW history AS (PARTITION BY user_id ORDER BY order_no)
