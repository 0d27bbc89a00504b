-- One row per job in array order; events without jobs keep one row with null job fields.
SELECT event_seq, job_pos, person_id, name, profile_text, current_status, skills_before, skills_after,
       new_skill, last_update, company_name, date_from, date_to
FROM (SELECT e.*, companies[i].company_name AS company_name, companies[i].date_from AS date_from,
           companies[i].date_to AS date_to, CAST(i AS INTEGER) AS job_pos
    FROM (SELECT *, unnest(CASE WHEN coalesce(len(companies), 0) > 0 THEN generate_series(1, len(companies))
                                ELSE [NULL::BIGINT] END) AS i FROM profile_events) e)
