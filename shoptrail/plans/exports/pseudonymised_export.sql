SELECT
    _id,
    sha256('export-salt:' || nullif(device_id, '')) AS device_token,
    sha256('export-salt:' || nullif(lower(trim(email_address, ' ')), '')) AS email_token,
    time_stamp,
    regexp_extract(current_url, '^[^?#]*') AS current_page,
    regexp_extract(referrer_url, '^[^?#]*') AS referrer_page,
    collection,
    product_id
FROM shop_events
