-- uses: customer_feature_mart
WITH features AS (
    SELECT *
    FROM (
        SELECT
            user_id,
            region,
            COLUMNS([
                'avg_order_cost', 'avg_order_rating', 'lifetime_seconds', 'total_orders',
                'used_cancel', 'used_installments', 'used_money_transfer'
            ])::DOUBLE
        FROM customer_feature_mart
        WHERE user_id IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, region))))
),
observations AS (
    SELECT
        region,
        a.feature AS feature_a,
        b.feature AS feature_b,
        if(b.value IS NOT NULL, a.value, NULL) AS x,
        if(a.value IS NOT NULL, b.value, NULL) AS y
    FROM features AS a
    JOIN features AS b USING (user_id, region)
    WHERE a.feature < b.feature
)
SELECT
    region,
    feature_a,
    feature_b,
    count(x) AS n_rows,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM observations
GROUP BY ALL
