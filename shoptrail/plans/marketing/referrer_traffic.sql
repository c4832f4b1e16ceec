WITH hosts AS (
    SELECT
        *,
        coalesce(lower(regexp_extract(referrer_url, '^[A-Za-z]+://([^/:?#]*)', 1)), '') AS referrer_host,
        lower(regexp_extract(current_url, '^[A-Za-z]+://([^/:?#]*)', 1)) AS own_host
    FROM shop_events
)
SELECT
    CASE WHEN coalesce(referrer_url, '') = '' THEN 'direct' WHEN referrer_host = '' THEN 'invalid'
         WHEN referrer_host = own_host THEN 'internal' ELSE 'external' END AS kind,
    referrer_host, count(*) AS event_count, count(DISTINCT nullif(device_id, '')) AS devices
FROM hosts
GROUP BY 1, 2
