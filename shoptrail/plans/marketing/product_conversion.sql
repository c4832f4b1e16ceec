WITH tracked AS (FROM ({{tracked_events}}) WHERE product_id <> ''),
bought AS ({{ordered_products}}),
views AS (FROM tracked WHERE collection = 'view_product')
SELECT
    product_id,
    coalesce(view_count, 0) AS view_count, coalesce(add_count, 0) AS add_count, coalesce(order_count, 0) AS order_count,
    coalesce(audience, 0) AS viewers, coalesce(converted, 0) AS converted_viewers,
    coalesce(converted, 0) / audience AS conversion
FROM (SELECT product_id, count(*) AS view_count, count(DISTINCT device_id) AS audience FROM views GROUP BY ALL)
FULL JOIN (
    SELECT product_id, count(*) AS add_count FROM tracked WHERE collection = 'add_to_cart' GROUP BY ALL
) USING (product_id)
FULL JOIN (SELECT product_id, count(*) AS order_count FROM bought GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT product_id, count(DISTINCT device_id) AS converted
    FROM views JOIN bought USING (device_id, product_id)
    WHERE bought.time_stamp >= views.time_stamp
    GROUP BY ALL
) USING (product_id)
