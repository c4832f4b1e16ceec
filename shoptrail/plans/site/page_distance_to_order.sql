WITH RECURSIVE moves AS (
    SELECT DISTINCT
        nullif(lower(regexp_extract(referrer_url, '^[^?#]*')), '') AS source,
        nullif(lower(regexp_extract(current_url, '^[^?#]*')), '') AS target,
        collection = 'checkout_success' AS confirms
    FROM shop_events
),
reached (page, distance, next_page) USING KEY (page) AS (
    SELECT DISTINCT target, 0, NULL::VARCHAR FROM moves WHERE confirms AND target IS NOT NULL
    UNION ALL
    SELECT source, distance + 1, min(target)
    FROM reached JOIN moves ON target = page
    WHERE source NOT IN (SELECT page FROM recurring.reached)
    GROUP BY source, distance
)
SELECT *
FROM (SELECT source AS page FROM moves UNION SELECT target FROM moves) LEFT JOIN reached USING (page)
WHERE page IS NOT NULL
