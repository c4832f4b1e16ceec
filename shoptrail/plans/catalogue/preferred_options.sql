WITH tallies AS (
    SELECT product_id, entry.option_label, entry.value_label, count(DISTINCT device_id) AS votes
    FROM (
        SELECT product_id, device_id, unnest(option) AS entry
        FROM shop_events
        WHERE collection = 'select_option' AND product_id <> '' AND device_id <> ''
    )
    WHERE entry.option_label IS NOT NULL AND entry.value_label IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER choice)::BIGINT AS all_votes, count(*) OVER choice AS value_count
FROM tallies
WINDOW choice AS (PARTITION BY product_id, option_label)
QUALIFY row_number() OVER (PARTITION BY product_id, option_label ORDER BY votes DESC, value_label) = 1
