SELECT line_id, path, problem, found_type FROM ({{document_faults}}) WHERE kind <> 'event'
