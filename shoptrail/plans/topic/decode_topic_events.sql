SELECT
    partition_id, msg_offset, _id, time_stamp,
    CASE WHEN time_stamp < 253402300800 THEN make_timestamp(time_stamp * 1000000) END AS event_time,
    event_time::DATE AS event_date,
    current_url, referrer_url, collection, len(cart_products)::INTEGER AS cart_items
FROM ({{decoded_messages}})
WHERE time_stamp > 0
