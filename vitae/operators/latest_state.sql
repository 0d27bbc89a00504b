-- Each person's newest event: greatest strict day (undated last), then greatest event_seq.
SELECT event_seq, person_id, name, skills_before, skills_after, new_skill, date, last_update,
       profile_text, current_status, companies
FROM (SELECT * EXCLUDE (rn, day) FROM (
    SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day,
           row_number() OVER (PARTITION BY person_id ORDER BY CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END DESC NULLS LAST, event_seq DESC) AS rn
    FROM profile_events WHERE person_id IS NOT NULL) WHERE rn = 1)
