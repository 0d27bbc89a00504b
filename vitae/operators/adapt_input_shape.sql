-- Person versions from the flat job-row shape equal those from nested events.
WITH d AS (SELECT * FROM (SELECT event_seq, job_pos, person_id, name, profile_text, current_status,
           strftime(CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS last_update, new_skill,
           CASE WHEN has_job THEN company_name END AS company_name,
           CASE WHEN has_job THEN strftime(CASE WHEN regexp_full_match(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?') THEN try_strptime(regexp_extract(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 1) || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 2), ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 3), ''), '1'), 2, '0'), '%Y-%m-%d')::DATE END, '%Y-%m-%d') END AS date_from,
           CASE WHEN has_job THEN strftime(coalesce(CASE WHEN regexp_full_match(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?') THEN try_strptime(regexp_extract(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 1) || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 2), ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 3), ''), '1'), 2, '0'), '%Y-%m-%d')::DATE END, current_date), '%Y-%m-%d') END AS date_to,
           skills_before, skills_after
    FROM (SELECT *, NOT (company_name IS NULL AND date_from IS NULL AND date_to IS NULL) AS has_job FROM (SELECT e.*, companies[i].company_name AS company_name, companies[i].date_from AS date_from,
           companies[i].date_to AS date_to, CAST(i AS INTEGER) AS job_pos
    FROM (SELECT *, unnest(CASE WHEN coalesce(len(companies), 0) > 0 THEN generate_series(1, len(companies))
                                ELSE [NULL::BIGINT] END) AS i FROM profile_events) e)))
    QUALIFY row_number() OVER (PARTITION BY person_id, company_name, date_from, date_to, new_skill, last_update
                               ORDER BY event_seq, job_pos) = 1),
g AS (
    SELECT person_id, name, profile_text, current_status, last_update,
           max(event_seq) AS event_seq, max(new_skill) AS new_skill,
           arg_min(skills_before, event_seq) FILTER (WHERE skills_before IS NOT NULL) AS skills_before_list,
           arg_min(skills_after, event_seq) FILTER (WHERE skills_after IS NOT NULL) AS skills_after_list
    FROM d GROUP BY person_id, name, profile_text, current_status, last_update
),
j AS (
    SELECT person_id, name, profile_text, current_status, last_update,
           list({'company_name': company_name, 'date_from': date_from, 'date_to': date_to}
                ORDER BY company_name NULLS FIRST, date_from NULLS FIRST, date_to NULLS FIRST) AS experiences
    FROM (SELECT DISTINCT person_id, name, profile_text, current_status, last_update, company_name, date_from, date_to
          FROM d WHERE NOT (company_name IS NULL AND date_from IS NULL AND date_to IS NULL))
    GROUP BY person_id, name, profile_text, current_status, last_update
)
SELECT g.person_id, g.name, g.profile_text, g.current_status, g.last_update, g.event_seq, g.new_skill,
       coalesce(j.experiences, []) AS experiences, g.skills_before_list, g.skills_after_list
FROM g LEFT JOIN j
  ON g.person_id IS NOT DISTINCT FROM j.person_id AND g.name IS NOT DISTINCT FROM j.name
 AND g.profile_text IS NOT DISTINCT FROM j.profile_text AND g.current_status IS NOT DISTINCT FROM j.current_status
 AND g.last_update IS NOT DISTINCT FROM j.last_update
