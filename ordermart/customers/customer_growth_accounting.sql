-- uses: purchases
WITH activity AS (
    SELECT DISTINCT
        user_id,
        date_trunc('month', bought)::DATE AS month,
        min(month) OVER (PARTITION BY user_id) AS first_month
    FROM purchases
)
SELECT
    coalesce(this.month, (prior.month + INTERVAL 1 MONTH)::DATE) AS month,
    count(this.month) AS active_users,
    count(*) FILTER (this.month = this.first_month) AS new_users,
    count(this.month - prior.month) AS retained_users,
    count(*) FILTER (this.month > this.first_month AND prior.month IS NULL) AS won_back_users,
    count(*) FILTER (this.month IS NULL) AS lapsed_users
FROM activity AS this
FULL JOIN (FROM activity WHERE month < (SELECT max(month) FROM activity)) AS prior
    ON prior.user_id = this.user_id AND prior.month + INTERVAL 1 MONTH = this.month
GROUP BY 1
