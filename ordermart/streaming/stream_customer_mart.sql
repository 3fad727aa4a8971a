-- uses: customer_mart_all_regions
SELECT * FROM customer_mart_all_regions
