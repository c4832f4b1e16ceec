-- The lines that enter the revenue table.
SELECT coalesce(product_id, 0)::BIGINT AS product_id, currency, amount * stripped AS revenue
FROM ({{checkout_items}})
WHERE time_stamp > 0 AND stripped IS NOT NULL
