WITH items AS (
    SELECT unnest(cart_products, max_depth := 2) FROM shop_events
    WHERE collection = 'checkout_success' AND time_stamp > 0
),
lines AS (
    SELECT
        coalesce(TRY_CAST(regexp_extract(product_id, '^[0-9]{1,9}$') AS BIGINT), 0) AS product_id,
        currency,
        {{stripped_price}} AS stripped,
        amount * stripped AS revenue
    FROM items
    WHERE stripped IS NOT NULL
)
{{totals_of_lines}}
