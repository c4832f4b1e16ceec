-- Each stored order with each of its known products once.
SELECT DISTINCT _id, item.product_id
FROM (SELECT _id, unnest(cart_products) AS item FROM shop_events WHERE collection = 'checkout_success')
WHERE item.product_id <> ''
