-- uses: basket_contents
WITH RECURSIVE totals AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(3, ceil(baskets / 5000)) AS needed
    FROM basket_contents
),
found AS (
    SELECT order_id, [product_id] AS products FROM basket_contents
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM found
    JOIN basket_contents USING (order_id)
    WHERE product_id > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT needed FROM totals)
)
SELECT
    array_to_string(products, ',') AS bundle,
    len(products)::INT AS bundle_size,
    count(*) AS orders,
    count(*) / (SELECT baskets FROM totals) AS support
FROM found
WHERE len(products) > 1
GROUP BY products
