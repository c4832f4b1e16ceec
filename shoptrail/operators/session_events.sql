-- The tracked events with their session and their `step` among their device's events.
WITH marked AS (
    SELECT *, row_number() OVER timeline AS step,
        coalesce(time_stamp - lag(time_stamp) OVER timeline > 1800, true) AS opens
    FROM ({{tracked_events}})
    WINDOW timeline AS (PARTITION BY device_id ORDER BY time_stamp, _id)
)
SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY device_id ORDER BY step))::INTEGER AS session_no FROM marked
