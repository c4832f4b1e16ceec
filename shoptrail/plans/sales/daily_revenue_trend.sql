WITH days AS (
    SELECT currency, event_date, count(DISTINCT _id) AS order_count, sum(amount)::BIGINT AS units,
        sum(revenue) AS revenue
    FROM ({{order_lines}})
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY currency ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY currency ORDER BY event_date) AS revenue_to_date
FROM days
