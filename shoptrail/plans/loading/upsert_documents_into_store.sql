WITH winners AS (
    SELECT event_id AS _id, line_id, doc
    FROM ({{valid_documents}})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT
    _id,
    if(_id IN (SELECT _id FROM shop_events), 'updated', 'inserted') AS action,
    line_id,
    (doc ->> 'time_stamp')::BIGINT AS time_stamp,
    doc ->> 'collection' AS collection,
    doc ->> 'current_url' AS current_url,
    doc ->> 'device_id' AS device_id,
    coalesce(list_sum((doc ->> '$.cart_products[*].amount')::BIGINT[]), 0)::BIGINT AS cart_units
FROM winners
UNION ALL
SELECT
    _id, 'kept', NULL, time_stamp, collection, current_url, device_id,
    coalesce(list_sum(list_transform(cart_products, lambda item: item.amount)), 0)::BIGINT
FROM shop_events ANTI JOIN winners USING (_id)
