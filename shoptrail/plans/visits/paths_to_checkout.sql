WITH visits AS ({{session_events}}),
buying AS (
    SELECT
        device_id, session_no,
        min(step) FILTER (collection = 'checkout_success') AS order_step,
        min(time_stamp) FILTER (collection = 'checkout_success') - min(time_stamp) AS seconds
    FROM visits
    GROUP BY device_id, session_no
    HAVING order_step IS NOT NULL
),
runs AS (
    SELECT device_id, session_no, step, collection
    FROM visits JOIN buying USING (device_id, session_no)
    WHERE step < order_step AND collection IS NOT NULL
    QUALIFY collection IS DISTINCT FROM lag(collection) OVER (PARTITION BY device_id, session_no ORDER BY step)
),
paths AS (
    SELECT device_id, session_no, array_to_string(list_reverse(list(collection ORDER BY step DESC)[1:6]), '>') AS route
    FROM runs
    GROUP BY device_id, session_no
)
SELECT coalesce(route, '') AS path, count(*) AS sessions, count(DISTINCT device_id) AS devices,
    avg(seconds) AS mean_seconds
FROM buying LEFT JOIN paths USING (device_id, session_no)
GROUP BY 1
