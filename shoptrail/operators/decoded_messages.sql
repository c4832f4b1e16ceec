-- Every message with its decoded fields.
WITH texts AS (SELECT *, TRY(decode(msg_value)) AS text FROM topic_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc FROM texts
)
SELECT
    partition_id, msg_offset, broker_time, msg_value,
    doc IS NOT NULL AS decodable,
    doc ->> '_id' AS _id,
    CASE WHEN json_type(doc, '$.time_stamp') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> 'time_stamp' AS BIGINT) END AS time_stamp,
    doc ->> 'current_url' AS current_url,
    doc ->> 'referrer_url' AS referrer_url,
    doc ->> 'collection' AS collection,
    CASE WHEN json_type(doc, '$.cart_products') = 'ARRAY'
        THEN list_transform(json_extract(doc, '$.cart_products[*]'), lambda item:
        CASE WHEN json_type(item) = 'OBJECT' THEN struct_pack(
            product_id := CASE WHEN json_type(item, '$.product_id') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> 'product_id' AS INTEGER) END,
            quoted_id := CASE WHEN json_type(item, '$.product_id') = 'VARCHAR' THEN item ->> 'product_id' END,
            amount := CASE WHEN json_type(item, '$.amount') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> 'amount' AS INTEGER) END,
            price := item ->> 'price',
            currency := item ->> 'currency',
            options := CASE WHEN json_type(item, '$.option') = 'ARRAY'
                THEN list_transform(json_extract(item, '$.option[*]'), lambda entry:
                CASE WHEN json_type(entry) = 'OBJECT' THEN struct_pack(
                    option_label := entry ->> 'option_label',
                    option_id := CASE WHEN json_type(entry, '$.option_id') LIKE '%BIGINT'
                        THEN TRY_CAST(entry ->> 'option_id' AS INTEGER) END,
                    value_label := entry ->> 'value_label',
                    value_id := CASE WHEN json_type(entry, '$.value_id') LIKE '%BIGINT'
                        THEN TRY_CAST(entry ->> 'value_id' AS INTEGER) END
                ) END) END
        ) END) END AS cart_products
FROM objects
