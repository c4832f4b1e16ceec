SELECT
    device_id, session_no, min(time_stamp) AS start_time, max(time_stamp) AS end_time, count(*) AS event_count,
    count(DISTINCT nullif(product_id, '')) AS product_count,
    first(current_url ORDER BY step) AS landing_url,
    last(collection ORDER BY step) AS exit_type,
    count(*) FILTER (collection = 'checkout_success') > 0 AS purchased
FROM ({{session_events}})
GROUP BY device_id, session_no
