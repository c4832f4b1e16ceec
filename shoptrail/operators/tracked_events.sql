-- The stored events that have a device and a time in seconds.
SELECT *, DATE '1970-01-01' + (time_stamp // 86400)::INTEGER AS event_date
FROM shop_events
WHERE device_id <> '' AND time_stamp > 0 AND time_stamp < 10000000000
