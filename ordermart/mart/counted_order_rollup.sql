-- The paid orders that are delivered or cancelled, rolled up to person and region.
-- uses: placed_orders, order_features
SELECT
    user_id,
    region,
    min(order_purchase_ts) AS first_order_ts,
    max(order_purchase_ts) AS last_order_ts,
    (epoch_us(last_order_ts) - epoch_us(first_order_ts)) / 1e6 AS lifetime_seconds,
    count(*) AS total_orders,
    avg(avg_review_score) AS avg_order_rating,
    count(*) FILTER (order_id IN (SELECT order_id FROM order_reviews)) AS num_orders_with_rating,
    sum(total_price)::DECIMAL(18, 2) AS total_order_costs,
    count(total_price) AS priced_orders,
    avg(total_price) AS avg_order_cost,
    count(*) FILTER (used_installments_in_order = 1) AS num_installment_orders,
    count(*) FILTER (used_promo_in_order = 1) AS num_orders_with_promo
FROM placed_orders
JOIN order_features USING (order_id)
WHERE region IS NOT NULL AND order_status IN ('Доставлено', 'Отменено')
GROUP BY user_id, region
