-- Each column's counts are: all rows, non-null values, distinct values.
WITH counted AS (
    FROM (
        UNPIVOT (
            SELECT
                'market_orders' AS table_name,
                [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
            FROM market_orders
        ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts
    )
    UNION ALL
    FROM (
        UNPIVOT (
            SELECT
                'market_users' AS table_name,
                [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
            FROM market_users
        ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts
    )
    UNION ALL
    FROM (
        UNPIVOT (
            SELECT
                'order_items' AS table_name,
                [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
            FROM order_items
        ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts
    )
    UNION ALL
    FROM (
        UNPIVOT (
            SELECT
                'order_payments' AS table_name,
                [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
            FROM order_payments
        ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts
    )
    UNION ALL
    FROM (
        UNPIVOT (
            SELECT
                'order_reviews' AS table_name,
                [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0'
            FROM order_reviews
        ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts
    )
)
SELECT
    table_name,
    column_name,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM counted
