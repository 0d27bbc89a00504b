-- Latest-event values of name, status, new skill and day overwrite stored ones when not null.
WITH latest AS (SELECT * EXCLUDE (rn, day) FROM (
    SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day,
           row_number() OVER (PARTITION BY person_id ORDER BY CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END DESC NULLS LAST, event_seq DESC) AS rn
    FROM profile_events WHERE person_id IS NOT NULL) WHERE rn = 1),
u AS (SELECT person_id, name, current_status, new_skill, strftime(CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS last_update FROM latest)
SELECT coalesce(u.person_id, s.person_id) AS person_id,
       coalesce(u.name, s.name) AS name, s.profile_text AS profile_text,
       coalesce(u.current_status, s.current_status) AS current_status,
       coalesce(u.last_update, s.last_update) AS last_update,
       coalesce(u.new_skill, s.new_skill) AS new_skill,
       s.experiences AS experiences, s.skills_before_list AS skills_before_list, s.skills_after_list AS skills_after_list
FROM snapshot_docs s FULL OUTER JOIN u ON s.person_id = u.person_id
