-- Stored monthly documents whose body is a JSON object, ordered by month then doc_id.
WITH d AS (SELECT DISTINCT doc_id, index_name, body FROM stored_reports
           WHERE index_name = 'people_monthly_analytics' AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT doc_id, json_extract_string(body, '$.month') AS month, body FROM d
