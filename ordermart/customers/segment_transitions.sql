-- uses: purchases
WITH segments (segment, fewest, most) AS (
    VALUES
        ('new', 0, 0),
        ('1 заказ', 1, 1),
        ('2-5 заказов', 2, 5),
        ('6-10 заказов', 6, 10),
        ('11 и более заказов', 11, 1e18)
),
person_quarters AS (
    SELECT
        user_id,
        unnest(generate_series(date_trunc('quarter', bought), latest, INTERVAL 3 MONTH)) AS opens
    FROM purchases
    WHERE order_no = 1
),
standings AS (
    SELECT
        opens,
        count(*) FILTER (bought < opens) AS at_start,
        count(*) FILTER (bought < opens + INTERVAL 3 MONTH) AS at_end
    FROM person_quarters
    JOIN purchases USING (user_id)
    GROUP BY user_id, opens
)
SELECT
    opens::DATE AS quarter_start,
    was.segment AS from_segment,
    becomes.segment AS to_segment,
    count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY opens, was.segment) AS share
FROM standings
JOIN segments AS was ON at_start BETWEEN was.fewest AND was.most
JOIN segments AS becomes ON at_end BETWEEN becomes.fewest AND becomes.most
GROUP BY opens, was.segment, becomes.segment
