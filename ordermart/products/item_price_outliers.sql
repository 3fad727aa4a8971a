-- Medians are taken of whole cents, which a double holds exactly.
WITH medians AS (
    SELECT product_id, median((price::DECIMAL(30, 2) * 100)::BIGINT) AS cents
    FROM order_items
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT
    order_id,
    order_item_id,
    product_id,
    price,
    cents / 100 AS median_price,
    CASE
        WHEN price::DECIMAL(30, 2) * 100 > 5 * cents THEN 'high'
        WHEN price::DECIMAL(30, 2) * 500 < cents THEN 'low'
    END AS direction
FROM order_items
JOIN medians USING (product_id)
WHERE direction IS NOT NULL
