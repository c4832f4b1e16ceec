SELECT _id, time_stamp, current_url, referrer_url, collection, len(cart_products)::INTEGER AS cart_items
FROM shop_events ANTI JOIN ({{decoded_messages}}) USING (_id)
