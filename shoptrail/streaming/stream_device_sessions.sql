SELECT
    device_id, min(time_stamp) AS start_time, max(time_stamp) AS end_time, count(*) AS event_count,
    count(*) FILTER (collection = 'checkout_success') AS order_count
FROM ({{session_events}})
GROUP BY device_id, session_no
