SELECT
    CASE WHEN coalesce(time_stamp, 0) <= 0 THEN 'bad_time'
         WHEN stripped IS NULL THEN 'bad_price'
         WHEN amount IS NULL THEN 'no_amount'
         WHEN column_name IS NULL THEN 'unlisted_currency'
         WHEN product_id IS NULL THEN 'no_product'
         ELSE 'counted' END AS outcome,
    coalesce(currency, '') AS currency,
    count(*) AS line_count,
    coalesce(sum(amount * stripped), 0) AS revenue
FROM ({{checkout_items}}) LEFT JOIN ({{currency_columns}}) USING (currency)
GROUP BY 1, 2
