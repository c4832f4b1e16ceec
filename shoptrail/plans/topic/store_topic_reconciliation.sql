WITH counted AS (
    SELECT
        _id,
        count(event._id) > 0 AS is_stored,
        count(message._id) AS copies,
        count(*) FILTER (event._id = message._id AND (
            event.time_stamp IS DISTINCT FROM message.time_stamp
            OR event.current_url IS DISTINCT FROM message.current_url
            OR event.referrer_url IS DISTINCT FROM message.referrer_url
            OR event.collection IS DISTINCT FROM message.collection
            OR list_transform(event.cart_products, lambda item: item.amount)
                IS DISTINCT FROM list_transform(message.cart_products, lambda item: item.amount)
        )) AS differing
    FROM shop_events AS event FULL JOIN (FROM ({{decoded_messages}}) WHERE _id IS NOT NULL) AS message USING (_id)
    GROUP BY 1
)
SELECT
    _id,
    CASE WHEN copies = 0 THEN 'unpublished' WHEN NOT is_stored THEN 'not_stored'
         WHEN differing > 0 THEN 'changed' WHEN copies > 1 THEN 'repeated' END AS status,
    copies, differing
FROM counted
WHERE status IS NOT NULL
