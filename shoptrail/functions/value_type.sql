-- The document store's name for the type of the JSON in `value`.
CASE json_type(value)
    WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'bool'
    WHEN 'NULL' THEN 'null'
    WHEN 'ARRAY' THEN 'array'
    WHEN 'DOUBLE' THEN 'double'
    WHEN 'OBJECT' THEN CASE
        WHEN regexp_full_match(json(value)::VARCHAR, '\{"\$oid":"[0-9a-fA-F]{24}"\}') THEN 'objectId'
        WHEN json_keys(value) = ['$date'] AND json_type(value, '$."$date"') = 'VARCHAR' THEN 'date'
        ELSE 'object' END
    ELSE CASE
        WHEN TRY_CAST(value::VARCHAR AS INTEGER) IS NOT NULL THEN 'int'
        WHEN TRY_CAST(value::VARCHAR AS BIGINT) IS NOT NULL THEN 'long'
        WHEN value IS NOT NULL THEN 'double' END
END
