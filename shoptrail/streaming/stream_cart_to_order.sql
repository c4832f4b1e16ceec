SELECT added._id AS add_id, added.device_id, added.product_id, bought._id AS order_id,
    bought.time_stamp - added.time_stamp AS seconds_to_order
FROM (FROM ({{tracked_events}}) WHERE collection = 'add_to_cart' AND product_id <> '') AS added
LEFT JOIN ({{ordered_products}}) AS bought
    ON bought.device_id = added.device_id AND bought.product_id = added.product_id
    AND bought.time_stamp BETWEEN added.time_stamp AND added.time_stamp + 3600
QUALIFY row_number() OVER (PARTITION BY added._id ORDER BY bought.time_stamp, bought._id) = 1
