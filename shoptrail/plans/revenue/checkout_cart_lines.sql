SELECT partition_id, msg_offset, line_no, _id, product_id, amount, stripped AS price, currency,
    (amount * stripped)::DECIMAL(38, 6) AS revenue
FROM ({{checkout_items}})
WHERE time_stamp > 0 AND stripped IS NOT NULL
