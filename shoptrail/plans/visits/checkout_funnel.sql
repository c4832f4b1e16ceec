WITH visits AS (
    SELECT
        coalesce(first(store_id ORDER BY step), '') AS store_id,
        string_agg(coalesce(list_position(['view_product', 'add_to_cart', 'checkout', 'checkout_success'], collection),
            0), '' ORDER BY step) AS steps
    FROM ({{session_events}})
    GROUP BY device_id, session_no
),
tried AS (
    SELECT
        *,
        unnest([1, 2, 3, 4]) AS step_no,
        unnest(['view_product', 'add_to_cart', 'checkout', 'checkout_success']) AS step_name,
        unnest(['%', '%1%', '%1%2%', '%1%2%3%']) AS so_far
    FROM visits
)
SELECT
    store_id, step_no, step_name,
    count(*) FILTER (steps LIKE so_far || step_no || '%') AS sessions,
    sessions / nullif(count(*) FILTER (steps LIKE so_far), 0) AS step_rate
FROM tried
GROUP BY store_id, step_no, step_name
