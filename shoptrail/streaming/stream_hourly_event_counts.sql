SELECT
    time_stamp // 3600 * 3600 AS hour_start,
    coalesce(collection, '') AS event_type,
    count(*) FILTER (floor(epoch(broker_time)) - time_stamp <= 3600) AS on_time,
    count(*) - on_time AS late
FROM ({{decoded_messages}})
WHERE time_stamp > 0 AND time_stamp < 10000000000
GROUP BY 1, 2
