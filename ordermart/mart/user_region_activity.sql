-- uses: counted_order_rollup, top_regions
SELECT * EXCLUDE (priced_orders) FROM counted_order_rollup SEMI JOIN top_regions USING (region)
