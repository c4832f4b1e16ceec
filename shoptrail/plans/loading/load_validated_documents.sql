WITH valid AS (
    SELECT line_id, line_id = min(line_id) OVER (PARTITION BY event_id) AS is_first FROM ({{valid_documents}})
)
SELECT
    line_id, event_id,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN is_first THEN 'stored' WHEN NOT is_first THEN 'duplicate'
        ELSE 'invalid' END AS status
FROM ({{parsed_documents}}) LEFT JOIN valid USING (line_id)
