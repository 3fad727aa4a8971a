-- uses: purchases
WITH exits AS (
    SELECT
        date_trunc('quarter', bought)::DATE AS cohort_quarter,
        ((epoch_us(coalesce(next_bought, latest)) - epoch_us(bought)) // 86400000000)::INT AS days,
        count(next_bought) AS repurchased,
        count(*) FILTER (next_bought IS NULL) AS censored
    FROM purchases
    WHERE order_no = 1
    GROUP BY 1, 2
),
exposed AS (
    SELECT
        cohort_quarter,
        days,
        (sum(repurchased + censored) OVER (PARTITION BY cohort_quarter ORDER BY days DESC))::BIGINT
            AS at_risk,
        repurchased,
        censored
    FROM exits
)
SELECT
    *,
    product(1 - repurchased / at_risk) OVER (PARTITION BY cohort_quarter ORDER BY days) AS survival
FROM exposed
