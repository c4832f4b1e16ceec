WITH views AS (
    SELECT product_id, (time_stamp // 21600 - unnest([0, 1, 2, 3])) * 21600 AS period_start
    FROM shop_events
    WHERE collection = 'view_product' AND product_id <> '' AND time_stamp > 0 AND time_stamp < 10000000000
)
SELECT
    period_start,
    (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, product_id))::INTEGER AS place,
    product_id,
    count(*) AS view_count
FROM views
GROUP BY period_start, product_id
QUALIFY place <= 5
