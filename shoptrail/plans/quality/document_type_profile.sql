WITH RECURSIVE nodes (line_id, path, value) AS (
    SELECT line_id, unnest(json_keys(doc)), unnest(json_extract(doc, '$.*')) FROM ({{parsed_documents}})
    UNION ALL
    SELECT
        line_id,
        path || coalesce('.' || unnest(json_keys(value)), '[]'),
        unnest(if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), json_extract(value, '$.*')))
    FROM nodes
    WHERE {{value_type}} IN ('array', 'object')
)
SELECT path, {{value_type}} AS value_type, count(*) AS occurrences, count(DISTINCT line_id) AS documents,
    min(line_id) AS first_line_id
FROM nodes
GROUP BY 1, 2
