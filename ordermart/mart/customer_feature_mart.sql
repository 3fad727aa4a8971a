-- uses: customer_mart_all_regions, top_regions
SELECT * REPLACE (coalesce(avg_order_rating, 0) AS avg_order_rating)
FROM customer_mart_all_regions
SEMI JOIN top_regions USING (region)
