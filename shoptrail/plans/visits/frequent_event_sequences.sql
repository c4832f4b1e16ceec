WITH RECURSIVE visits AS ({{session_events}}),
total AS (SELECT count(*) FILTER (opens) AS sessions FROM visits),
matches (device_id, session_no, types, step) AS (
    SELECT device_id, session_no, [collection], min(step) FROM visits WHERE collection IS NOT NULL
    GROUP BY device_id, session_no, collection
    UNION ALL
    SELECT device_id, session_no, list_append(types, collection), min(visits.step)
    FROM matches JOIN visits USING (device_id, session_no)
    WHERE len(types) < 4 AND visits.step > matches.step AND collection IS NOT NULL
    GROUP BY device_id, session_no, types, collection
)
SELECT
    array_to_string(types, '>') AS pattern, len(types)::INTEGER AS pattern_length, count(*) AS sessions,
    count(*) / (SELECT sessions FROM total) AS support
FROM matches
WHERE len(types) > 1
GROUP BY types
HAVING count(*) * 20 >= (SELECT sessions FROM total)
