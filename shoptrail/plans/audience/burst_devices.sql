WITH spans AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY device_id ORDER BY time_stamp RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS in_span
    FROM ({{tracked_events}})
)
SELECT
    device_id, max(in_span) AS peak_events, first(time_stamp ORDER BY in_span DESC, time_stamp) AS peak_start,
    count(*) AS event_count, count(DISTINCT ip) AS ip_count,
    count(*) FILTER (collection = 'checkout_success') AS order_count
FROM spans
GROUP BY device_id
HAVING peak_events >= 20
