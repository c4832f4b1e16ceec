SELECT
    _id, partition_id, msg_offset, time_stamp, collection,
    count(*) OVER (PARTITION BY _id) AS copies,
    count(DISTINCT msg_value) OVER (PARTITION BY _id) AS versions
FROM ({{decoded_messages}})
WHERE _id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC) = 1
