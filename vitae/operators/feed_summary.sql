-- Rows, distinct ids (null counts as one), null ids and the range of strict days.
SELECT count(*) AS total_rows,
       count(DISTINCT person_id) + CASE WHEN count(*) FILTER (WHERE person_id IS NULL) > 0 THEN 1 ELSE 0 END AS distinct_ids,
       count(*) FILTER (WHERE person_id IS NULL) AS null_ids,
       min(CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END) AS earliest_update,
       max(CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END) AS latest_update
FROM profile_events
