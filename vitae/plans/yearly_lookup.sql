-- Stored yearly documents whose body is a JSON object; year only when stored as a JSON string.
WITH d AS (SELECT DISTINCT doc_id, index_name, body FROM stored_reports
           WHERE index_name = 'people_yearly_stats' AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT doc_id, CASE WHEN json_type(body, '$.year') = 'VARCHAR' THEN json_extract_string(body, '$.year') END AS year, body FROM d
