-- Months holding at least one dated event.
SELECT DISTINCT strftime(day, '%Y-%m') AS month
FROM (SELECT CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM profile_events)
WHERE day IS NOT NULL
