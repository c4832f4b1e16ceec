WITH latest AS (
    SELECT partition_id, msg_offset
    FROM ({{decoded_messages}})
    WHERE time_stamp > 0 AND collection = 'checkout_success'
    QUALIFY _id IS NULL OR row_number() OVER (PARTITION BY _id ORDER BY broker_time DESC, partition_id DESC,
        msg_offset DESC) = 1
)
SELECT
    coalesce(product_id, TRY_CAST(regexp_extract(quoted_id, '^[0-9]{1,9}$') AS INTEGER), 0)::BIGINT AS product_id,
    currency,
    sum(amount)::BIGINT AS units,
    sum(amount * locale) AS revenue
FROM ({{checkout_items}}) JOIN latest USING (partition_id, msg_offset)
WHERE locale IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2
