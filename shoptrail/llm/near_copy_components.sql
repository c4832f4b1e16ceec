WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, if(len(words) = 0, [],
                      list_distinct([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]))
                   AS shingles
    FROM ({{document_words}})
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
