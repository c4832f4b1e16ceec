WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT product_id, device_id FROM shop_events
        WHERE collection = 'view_product' AND product_id <> '' AND device_id <> '')
    QUALIFY size >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_devices,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences AS a JOIN audiences AS b ON a.device_id = b.device_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
