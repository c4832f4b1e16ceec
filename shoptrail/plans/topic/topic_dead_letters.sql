SELECT
    partition_id, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_payload'
         WHEN NOT decodable THEN 'undecodable'
         WHEN time_stamp IS NULL THEN 'no_time'
         WHEN time_stamp <= 0 THEN 'bad_time'
         WHEN collection = 'checkout_success' AND coalesce(len(cart_products), 0) = 0 THEN 'no_cart' END AS reason,
    _id,
    coalesce(octet_length(msg_value), 0)::INTEGER AS payload_bytes
FROM ({{decoded_messages}})
WHERE reason IS NOT NULL
