WITH deliveries AS (
    SELECT
        *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1 AS skipped,
        CASE WHEN time_stamp > 0 AND time_stamp < 10000000000
            THEN floor(epoch(broker_time))::BIGINT - time_stamp END AS delay
    FROM ({{decoded_messages}})
)
SELECT
    partition_id,
    make_timestamp(epoch_us(broker_time))::DATE AS broker_date,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS skipped_offsets,
    count(*) FILTER (delay > 3600) AS late_messages,
    max(delay) AS max_delay
FROM deliveries
GROUP BY 1, 2
