-- uses: segmented_mart
SELECT
    grouping(region, segment, cohort_month)::INT AS total_level,
    region,
    segment,
    cohort_month,
    count(*) AS mart_rows,
    count(DISTINCT user_id) AS total_users,
    sum(m.total_orders)::BIGINT AS total_orders,
    sum(total_order_costs) AS total_order_costs,
    avg(cost_per_order) AS avg_costs,
    sum(num_installment_orders) / sum(m.total_orders) AS installments_ratio
FROM (SELECT *, date_trunc('month', first_order_ts)::DATE AS cohort_month FROM segmented_mart) AS m
GROUP BY CUBE (region, segment, cohort_month)
HAVING count(*) > 0
