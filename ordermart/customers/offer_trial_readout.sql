-- uses: purchases, delivered_order_cost
WITH participants AS (
    FROM offers
    WHERE user_id IS NOT NULL
        AND assigned_at IS NOT NULL
        AND offer IN ('рассрочка', 'промокод')
        AND arm IN ('test', 'control')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY assigned_at, assignment_id) = 1
),
people AS (
    SELECT offer, arm, count(order_id) > 0 AS came_back, coalesce(sum(total_price), 0) AS spent
    FROM participants
    LEFT JOIN purchases
        ON purchases.user_id = participants.user_id
        AND bought > assigned_at
        AND bought <= assigned_at + INTERVAL 90 DAY
    LEFT JOIN delivered_order_cost USING (order_id)
    GROUP BY participants.user_id, offer, arm
),
outcomes (offer, arm, outcome, value) AS (
    SELECT offer, arm, 'repeat', came_back::DOUBLE FROM people
    UNION ALL
    SELECT offer, arm, 'spend', spent::DOUBLE FROM people
)
SELECT
    offer,
    outcome,
    count(*) FILTER (arm = 'test') AS test_users,
    count(*) FILTER (arm = 'control') AS control_users,
    avg(value) FILTER (arm = 'test') AS test_mean,
    avg(value) FILTER (arm = 'control') AS control_mean,
    test_mean - control_mean AS effect,
    sqrt(
        var_samp(value) FILTER (arm = 'test') / test_users
        + var_samp(value) FILTER (arm = 'control') / control_users
    ) AS std_error,
    effect - 1.96 * std_error AS ci_low,
    effect + 1.96 * std_error AS ci_high
FROM outcomes
GROUP BY offer, outcome
