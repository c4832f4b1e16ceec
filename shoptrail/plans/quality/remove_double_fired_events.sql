WITH groups AS (
    SELECT * EXCLUDE (_id), list(_id) AS ids, min(_id) AS kept_id
    FROM shop_events
    WHERE device_id <> '' AND time_stamp > 0
    GROUP BY ALL
)
SELECT * FROM (SELECT unnest(ids) AS _id, kept_id, collection, time_stamp FROM groups) WHERE _id <> kept_id
