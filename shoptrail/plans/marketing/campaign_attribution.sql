WITH tracked AS ({{tracked_events}})
SELECT
    purchase._id,
    count(touch._id) AS touches,
    first(lower(touch.utm_source) ORDER BY touch.time_stamp, touch._id) AS first_source,
    last(lower(touch.utm_source) ORDER BY touch.time_stamp, touch._id) AS last_source,
    last(lower(touch.utm_medium) ORDER BY touch.time_stamp, touch._id) AS last_medium,
    min(purchase.time_stamp - touch.time_stamp) AS seconds_since_touch
FROM (FROM tracked WHERE collection = 'checkout_success') AS purchase
LEFT JOIN (FROM tracked WHERE lower(utm_source) NOT IN ('', 'false')) AS touch
    ON touch.device_id = purchase.device_id AND touch.time_stamp BETWEEN purchase.time_stamp - 604800
        AND purchase.time_stamp
GROUP BY purchase._id
