WITH visits AS (SELECT *, coalesce(collection, '') AS event_type FROM ({{session_events}})),
moves AS (
    SELECT event_type AS from_type, lead(event_type, 1, '(exit)') OVER visit AS to_type,
        lead(time_stamp) OVER visit - time_stamp AS seconds
    FROM visits
    WINDOW visit AS (PARTITION BY device_id, session_no ORDER BY step)
    UNION ALL
    SELECT '(start)', event_type, NULL FROM visits WHERE opens
)
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
    avg(seconds) AS mean_seconds
FROM moves
GROUP BY from_type, to_type
