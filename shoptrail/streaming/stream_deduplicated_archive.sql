WITH archived AS (
    SELECT DISTINCT
        _id, time_stamp, collection, current_url, referrer_url,
        list_transform(cart_products, lambda item: CASE WHEN item IS NOT NULL THEN struct_pack(
            product_id := item.product_id, amount := item.amount, price := item.price, currency := item.currency,
            options := item.options
        ) END) AS cart
    FROM ({{decoded_messages}})
    WHERE _id IS NOT NULL AND time_stamp > 0 AND time_stamp < 10000000000
)
SELECT
    * EXCLUDE (cart),
    DATE '1970-01-01' + (time_stamp // 86400)::INTEGER AS event_date,
    coalesce(list_sum(list_transform(cart, lambda item: item.amount)), 0)::BIGINT AS cart_units
FROM archived
