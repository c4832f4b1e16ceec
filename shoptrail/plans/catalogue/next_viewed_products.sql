WITH views AS (
    SELECT device_id, product_id,
        lead(product_id) OVER (PARTITION BY device_id, session_no ORDER BY step) AS next_product_id
    FROM ({{session_events}})
    WHERE collection = 'view_product' AND product_id <> ''
),
pairs AS (
    SELECT product_id, next_product_id, count(DISTINCT device_id) AS devices, count(*) AS moves
    FROM views
    WHERE product_id <> next_product_id
    GROUP BY ALL
)
SELECT
    product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY devices DESC, moves DESC, next_product_id))::INTEGER AS place,
    next_product_id, devices, moves
FROM pairs
QUALIFY place <= 5
