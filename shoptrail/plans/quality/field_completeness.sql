WITH cells AS (
    FROM (SELECT coalesce(collection, '') AS event_type, COLUMNS(*)::VARCHAR FROM shop_events)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (event_type))))
)
SELECT
    event_type, field,
    count(*) AS event_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (value = if(field IN ('option', 'cart_products'), '[]', '')) AS empty_count,
    if(field IN ('option', 'cart_products'), NULL, count(DISTINCT value)) AS distinct_count
FROM cells
GROUP BY event_type, field
