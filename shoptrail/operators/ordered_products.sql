-- Each tracked order with each of its known products once.
SELECT _id, device_id, time_stamp, items.product_id
FROM ({{tracked_events}}) JOIN ({{basket_items}}) AS items USING (_id)
