SELECT line_id, path AS field, problem, found_type FROM ({{document_faults}}) WHERE kind = 'event'
