-- The sold items of the stored orders.
WITH items AS (
    SELECT _id, time_stamp, device_id, store_id, email_address, unnest(cart_products, max_depth := 2)
    FROM shop_events
    WHERE collection = 'checkout_success' AND time_stamp > 0
)
SELECT
    *,
    amount * {{stripped_price}} AS revenue,
    CASE WHEN time_stamp < 10000000000 THEN DATE '1970-01-01' + (time_stamp // 86400)::INTEGER END AS event_date
FROM items
WHERE currency IS NOT NULL AND revenue IS NOT NULL
