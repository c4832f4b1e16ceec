-- The cart items of all stored events that show a readable price for a known product and currency.
WITH items AS (
    SELECT _id, time_stamp, collection, (generate_subscripts(cart_products, 1) - 1)::INTEGER AS line_no,
        unnest(cart_products, max_depth := 2)
    FROM shop_events
)
SELECT * FROM (SELECT * REPLACE ({{locale_price}} AS price) FROM items)
WHERE product_id <> '' AND currency <> '' AND price IS NOT NULL
