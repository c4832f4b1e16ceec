WITH tracked AS ({{tracked_events}}),
added AS (
    SELECT device_id, product_id, max(time_stamp) AS added_time, count(*) AS add_count
    FROM tracked
    WHERE collection = 'add_to_cart' AND product_id <> ''
    GROUP BY ALL
),
addresses AS (
    SELECT device_id, last(email_address ORDER BY time_stamp, _id) AS email_address FROM tracked
    WHERE email_address <> '' GROUP BY ALL
)
SELECT *
FROM added LEFT JOIN addresses USING (device_id)
WHERE added_time + 86400 <= (SELECT max(time_stamp) FROM tracked) AND NOT EXISTS (
    FROM ({{ordered_products}}) AS bought
    WHERE bought.device_id = added.device_id AND bought.product_id = added.product_id
        AND bought.time_stamp BETWEEN added_time AND added_time + 86400
)
