SELECT
    _id, collection, (row_number() OVER (PARTITION BY collection ORDER BY _id))::INTEGER AS sample_no,
    device_id, time_stamp, current_url, referrer_url, email_address, product_id, len(option)::INTEGER AS option_count
FROM shop_events
QUALIFY sample_no <= 3
