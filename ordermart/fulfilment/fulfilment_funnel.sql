WITH stages AS (
    SELECT
        order_purchase_ts,
        epoch_us(order_approved_at) - epoch_us(order_purchase_ts) AS to_approve,
        epoch_us(order_delivered_carrier_ts) - epoch_us(order_approved_at) AS to_ship,
        epoch_us(order_delivered_ts) - epoch_us(order_delivered_carrier_ts) AS to_deliver,
        to_approve >= 0 AS is_approved,
        is_approved AND to_ship >= 0 AS is_shipped,
        is_shipped AND to_deliver >= 0 AS is_delivered,
        EXISTS (
            FROM order_reviews AS r
            WHERE r.order_id = o.order_id AND review_creation_date >= order_delivered_ts::DATE
        ) AS has_review
    FROM market_orders AS o
    WHERE order_purchase_ts IS NOT NULL
)
SELECT
    date_trunc('month', order_purchase_ts)::DATE AS purchase_month,
    count(*) AS purchased,
    count(*) FILTER (is_approved) AS approved,
    count(*) FILTER (is_shipped) AS shipped,
    count(*) FILTER (is_delivered) AS delivered,
    count(*) FILTER (is_delivered AND has_review) AS reviewed,
    avg(to_approve) FILTER (is_approved) / 3600e6 AS avg_hours_to_approve,
    avg(to_ship) FILTER (is_shipped) / 3600e6 AS avg_hours_to_ship,
    avg(to_deliver) FILTER (is_delivered) / 3600e6 AS avg_hours_to_deliver
FROM stages
GROUP BY 1
