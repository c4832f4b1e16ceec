SELECT
    coalesce(lower(regexp_extract(landing_url, '^[^?#]*')), '') AS landing_page,
    count(*) AS sessions,
    count(*) FILTER (event_count = 1) AS bounces,
    count(*) FILTER (purchased) AS buying_sessions,
    avg(end_time - start_time) AS mean_seconds
FROM ({{device_sessions}})
GROUP BY 1
