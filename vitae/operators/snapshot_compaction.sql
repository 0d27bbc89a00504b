-- The logged events of each person's newest day, each record once.
WITH log AS (SELECT DISTINCT * FROM event_log),
days AS (SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM log)
SELECT * EXCLUDE (day) FROM days QUALIFY day IS NOT DISTINCT FROM max(day) OVER (PARTITION BY person_id)
