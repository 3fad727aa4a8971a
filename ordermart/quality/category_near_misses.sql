WITH categories (column_name, value) AS (
    SELECT 'region', region FROM market_users
    UNION ALL
    SELECT 'order_status', order_status FROM market_orders
    UNION ALL
    SELECT 'payment_type', payment_type FROM order_payments
),
spellings AS (
    SELECT
        column_name,
        value,
        count(*) AS row_count,
        translate(
            regexp_replace(lower(value), '[\s\p{Z}\p{M}]', '', 'g'),
            'abcehkmoptxyёй',
            'авсенкмортхуеи'
        ) AS reading
    FROM categories
    WHERE value IS NOT NULL
    GROUP BY column_name, value
),
usual AS (
    FROM spellings
    QUALIFY row_number() OVER (PARTITION BY column_name, reading ORDER BY row_count DESC, value) = 1
)
SELECT
    own.column_name,
    own.value,
    own.row_count,
    other.value AS usual_value,
    other.row_count AS usual_row_count
FROM spellings AS own
JOIN usual AS alike USING (column_name, reading)
JOIN usual AS other ON other.column_name = own.column_name
WHERE other.reading = own.reading
    OR other.row_count >= 10 * alike.row_count
    AND length(own.reading) >= 5
    AND list_contains(
        [
            other.reading[:place - 1] || other.reading[place + 1:]
            FOR place IN generate_series(1, length(other.reading))
            IF regexp_matches(other.reading[place], '\pL')
        ],
        own.reading
    )
QUALIFY own.value <> other.value AND row_number() OVER (
    PARTITION BY own.column_name, own.value ORDER BY other.row_count DESC, other.value
) = 1
