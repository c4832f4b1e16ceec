-- Every cart item of a successful checkout on the topic, with its price read both ways.
WITH items AS (
    SELECT
        partition_id, msg_offset, _id, time_stamp,
        (generate_subscripts(cart_products, 1) - 1)::INTEGER AS line_no,
        unnest(cart_products, max_depth := 2)
    FROM ({{decoded_messages}})
    WHERE collection = 'checkout_success'
)
SELECT *, {{stripped_price}} AS stripped, {{locale_price}} AS locale FROM items
