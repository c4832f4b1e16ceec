WITH days AS (
    SELECT DISTINCT device_id, event_date AS day, min(event_date) OVER (PARTITION BY device_id) AS first_day
    FROM ({{tracked_events}})
)
SELECT
    event_date,
    count(DISTINCT device_id) FILTER (first_day = event_date) AS new_devices,
    count(DISTINCT device_id) FILTER (day = event_date) AS devices_1d,
    count(DISTINCT device_id) FILTER (day > event_date - 7) AS devices_7d,
    count(DISTINCT device_id) AS devices_28d
FROM (SELECT DISTINCT day AS event_date FROM days) JOIN days ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
