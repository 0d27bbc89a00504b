-- Per month, the person whose latest state in the month lists the most skills; ties to the smallest id.
SELECT month, person_id, skills_count FROM (
    SELECT month, person_id, CAST(coalesce(len(skills_after), 0) AS INTEGER) AS skills_count,
           row_number() OVER (PARTITION BY month ORDER BY coalesce(len(skills_after), 0) DESC, person_id) AS r
    FROM (SELECT * FROM (
    SELECT *, strftime(day, '%Y-%m') AS month,
           row_number() OVER (PARTITION BY strftime(day, '%Y-%m'), person_id ORDER BY day DESC, event_seq DESC) AS rn
    FROM (SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM profile_events)
    WHERE person_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1)) WHERE r = 1
