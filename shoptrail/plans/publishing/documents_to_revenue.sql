WITH topic_messages AS (
    SELECT 0 AS partition_id, line_id AS msg_offset, received_at AS broker_time, encode(doc) AS msg_value
    FROM ({{valid_documents}})
    QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
)
SELECT * FROM ({{revenue_by_product_currency}})
