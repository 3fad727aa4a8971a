-- uses: basket_contents, product_pair_affinity
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM product_pair_affinity
    WHERE 10 * pair_orders >= orders_a + orders_b - pair_orders
),
reachable AS (
    SELECT product_id, product_id AS reached FROM basket_contents
    UNION
    SELECT product_id, there FROM reachable JOIN links ON here = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY product_id
