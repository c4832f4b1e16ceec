-- The raw lines that keep every rule.
SELECT * FROM ({{parsed_documents}}) ANTI JOIN ({{document_faults}}) USING (line_id)
