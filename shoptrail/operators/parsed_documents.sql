-- Each raw line once, with `doc` set if it is one whole JSON object, and that object's id.
WITH objects AS (
    SELECT DISTINCT
        line_id, received_at,
        CASE WHEN json_valid(doc_json) THEN CASE WHEN json_type(doc_json) = 'OBJECT' THEN doc_json END END AS doc
    FROM raw_documents
)
SELECT
    line_id, received_at, doc,
    CASE {{value_type}} WHEN 'objectId' THEN lower(value ->> '$."$oid"') WHEN 'string'
        THEN value ->> '$' END AS event_id
FROM (SELECT *, doc -> '_id' AS value FROM objects)
