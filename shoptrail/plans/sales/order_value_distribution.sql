WITH order_values AS (SELECT _id, currency, sum(revenue) AS revenue FROM ({{order_lines}}) GROUP BY ALL),
sorted AS (
    SELECT currency, count(*) AS n, list(revenue ORDER BY revenue) AS ascending, sum(revenue) AS total FROM order_values
    GROUP BY ALL
)
SELECT
    currency, n AS order_count, ascending[1] AS min_value,
    ascending[(n * 50 + 99) // 100] AS p50, ascending[(n * 90 + 99) // 100] AS p90,
    ascending[(n * 99 + 99) // 100] AS p99,
    ascending[n] AS max_value, total::DOUBLE / n AS mean_value
FROM sorted
