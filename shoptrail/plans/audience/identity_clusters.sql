WITH RECURSIVE holders AS (
    SELECT device_id, 'account:' || user_id_db AS identifier FROM shop_events WHERE device_id <> '' AND user_id_db <> ''
    UNION
    SELECT device_id, 'address:' || lower(trim(email_address, ' ')) FROM shop_events
    WHERE device_id <> '' AND trim(email_address, ' ') <> ''
),
personal AS (FROM holders QUALIFY count(*) OVER (PARTITION BY identifier) <= 20),
links AS (SELECT DISTINCT a.device_id, b.device_id AS other FROM personal AS a JOIN personal AS b USING (identifier)),
reach (device_id, member) AS (
    SELECT DISTINCT device_id, device_id FROM shop_events WHERE device_id <> ''
    UNION
    SELECT reach.device_id, other FROM reach JOIN links ON links.device_id = member
)
SELECT device_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY device_id
