SELECT dataset, CASE WHEN row_count > 0 THEN 'ready' WHEN row_count = 0 THEN 'empty' ELSE 'missing' END AS status,
    row_count
FROM (VALUES
    ('shop_events', (SELECT count(*) FROM shop_events)),
    ('raw_documents', (SELECT count(*) FROM raw_documents)),
    ('topic_messages', (SELECT count(*) FROM topic_messages)),
    ('dump_files', (SELECT count(*) FROM dump_files)),
    ('stored_totals', (SELECT count(*) FROM stored_totals)),
    ('event_archive', NULL)
) AS counted (dataset, row_count)
