WITH customers AS (
    SELECT lower(trim(email_address, ' ')) AS email, currency, count(DISTINCT _id) AS order_count,
        sum(revenue) AS revenue,
        max(event_date) AS last_order
    FROM ({{order_lines}})
    WHERE event_date IS NOT NULL AND email <> ''
    GROUP BY ALL
)
SELECT
    *,
    (DATE '2024-11-11' - last_order)::INTEGER AS recency_days,
    (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY revenue) - 1)
        // count(*) OVER (PARTITION BY currency))::INTEGER AS spend_fifth
FROM customers
