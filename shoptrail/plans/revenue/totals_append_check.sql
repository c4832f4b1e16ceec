WITH lines AS (
    SELECT product_id AS decoded_id, coalesce(product_id, 0)::BIGINT AS product_key, currency,
        amount * stripped AS revenue
    FROM ({{checkout_items}})
    WHERE time_stamp > 0 AND stripped IS NOT NULL
)
SELECT DISTINCT product_key AS product_id, 'null_key' AS problem, 'product_id' AS column_name FROM lines
WHERE decoded_id IS NULL
UNION ALL
SELECT product_key, 'duplicate_key', 'product_id' FROM lines GROUP BY product_key
HAVING count(decoded_id) BETWEEN 1 AND count(*) - 1
UNION ALL
SELECT product_id, 'existing_key', 'product_id' FROM stored_totals WHERE product_id IN (SELECT product_key FROM lines)
UNION ALL
SELECT product_key, 'overflow', column_name
FROM lines JOIN ({{currency_columns}}) USING (currency)
GROUP BY product_key, column_name
HAVING abs(round(sum(revenue), 2)) >= 10000000000000000
