-- Every broken rule in the raw documents, at any depth.
WITH documents AS ({{parsed_documents}}),
rules AS (
    SELECT kind, unnest(names) AS name, is_required, types FROM (VALUES
        ('event', ['_id'], true, ['objectId', 'string']),
        ('event', ['time_stamp'], true, ['int', 'long']),
        ('event', ['current_url', 'collection'], true, ['string']),
        ('event', ['ip', 'user_agent', 'resolution', 'user_id_db', 'device_id', 'api_version', 'store_id',
                   'local_time', 'referrer_url', 'email_address', 'product_id'], false, ['string', 'null']),
        ('event', ['show_recommendation', 'utm_source', 'utm_medium'], false, ['string', 'bool', 'null']),
        ('event', ['recommendation'], false, ['bool', 'null']),
        ('event', ['option', 'cart_products'], false, ['array', 'null']),
        ('item', ['product_id'], true, ['int', 'string']),
        ('item', ['amount'], true, ['int']),
        ('item', ['price', 'currency'], true, ['string']),
        ('item', ['option'], false, ['array', 'null']),
        ('option', ['option_label', 'value_label'], false, ['string', 'null']),
        ('option', ['option_id', 'value_id'], false, ['int', 'string', 'null'])
    ) AS listed (kind, names, is_required, types)
),
roots AS (SELECT line_id, 'event' AS kind, '' AS path, doc::JSON AS value FROM documents WHERE doc IS NOT NULL),
items AS (
    SELECT line_id, 'item' AS kind, 'cart_products[' || (generate_subscripts(found, 1) - 1) || ']' AS path,
        unnest(found) AS value
    FROM (SELECT line_id, json_extract(value, '$.cart_products[*]') AS found FROM roots)
),
choices AS (
    SELECT line_id, 'option' AS kind, ltrim(path || '.option[', '.') || (generate_subscripts(found, 1) - 1) || ']',
        unnest(found)
    FROM (SELECT line_id, path, json_extract(value, '$.option[*]') AS found FROM (FROM roots UNION ALL FROM items))
),
elements AS (SELECT *, {{value_type}} AS found_type FROM (FROM items UNION ALL FROM choices)),
objects AS (FROM roots UNION ALL SELECT line_id, kind, path, value FROM elements WHERE found_type = 'object'),
fields AS (
    SELECT *, {{value_type}} AS found_type
    FROM (
        SELECT line_id, kind, ltrim(path || '.' || name, '.') AS path, is_required, types,
            json_extract(objects.value, name) AS value
        FROM objects JOIN rules USING (kind)
    )
)
SELECT line_id, kind, path, if(found_type IS NULL, 'missing', 'type') AS problem, found_type
FROM fields
WHERE if(found_type IS NULL, is_required, NOT list_contains(types, found_type))
UNION ALL SELECT line_id, kind, path, 'type', found_type FROM elements WHERE found_type <> 'object'
UNION ALL SELECT line_id, 'event', '$', 'malformed', NULL FROM documents WHERE doc IS NULL
