SELECT
    device_id, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen, count(*) AS event_count,
    count(*) FILTER (collection = 'checkout_success') AS order_count,
    last(user_id_db ORDER BY time_stamp, _id) FILTER (user_id_db <> '') AS user_id_db,
    last(email_address ORDER BY time_stamp, _id) FILTER (email_address <> '') AS email_address,
    last(store_id ORDER BY time_stamp, _id) FILTER (store_id <> '') AS store_id,
    last(product_id ORDER BY time_stamp, _id) FILTER (product_id <> '') AS product_id
FROM ({{tracked_events}})
GROUP BY device_id
