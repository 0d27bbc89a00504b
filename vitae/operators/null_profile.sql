-- Null count of every column of the event feed.
UNPIVOT (
    SELECT count(*) FILTER (WHERE event_seq IS NULL) AS event_seq,
           count(*) FILTER (WHERE person_id IS NULL) AS person_id,
           count(*) FILTER (WHERE name IS NULL) AS name,
           count(*) FILTER (WHERE skills_before IS NULL) AS skills_before,
           count(*) FILTER (WHERE skills_after IS NULL) AS skills_after,
           count(*) FILTER (WHERE new_skill IS NULL) AS new_skill,
           count(*) FILTER (WHERE date IS NULL) AS date,
           count(*) FILTER (WHERE last_update IS NULL) AS last_update,
           count(*) FILTER (WHERE profile_text IS NULL) AS profile_text,
           count(*) FILTER (WHERE current_status IS NULL) AS current_status,
           count(*) FILTER (WHERE companies IS NULL) AS companies
    FROM profile_events
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
