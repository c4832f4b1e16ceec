SELECT
    _id, device_id, time_stamp, current_url, referrer_url, email_address, collection, product_id,
    len(option)::INTEGER AS option_count,
    if(len(option) = 0, '', array_to_string(list_transform(option, lambda entry:
        concat(entry.option_label, '|', entry.option_id, '|', entry.value_label, '|', entry.value_id)
    ), ';')) AS option_text
FROM shop_events
