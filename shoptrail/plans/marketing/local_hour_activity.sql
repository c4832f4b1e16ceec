WITH parsed AS (SELECT *, try_strptime(local_time, '%Y-%m-%d %H:%M:%S') AS reading FROM shop_events),
clocks AS (
    SELECT *, CASE WHEN strftime(reading, '%Y-%m-%d %H:%M:%S') = local_time THEN reading END AS clock FROM parsed
)
SELECT
    coalesce(store_id, '') AS store_id,
    coalesce(isodow(clock), -1)::INTEGER AS local_weekday,
    coalesce(hour(clock), -1)::INTEGER AS local_hour,
    count(*) AS event_count,
    count(*) FILTER (collection = 'checkout_success') AS order_count
FROM clocks
GROUP BY 1, 2, 3
