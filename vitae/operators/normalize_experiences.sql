-- Job dates as ISO days; a null or unreadable end becomes today.
SELECT event_seq, job_pos, person_id, company_name,
       strftime(CASE WHEN regexp_full_match(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?') THEN try_strptime(regexp_extract(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 1) || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 2), ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 3), ''), '1'), 2, '0'), '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS date_from,
       strftime(coalesce(CASE WHEN regexp_full_match(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?') THEN try_strptime(regexp_extract(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 1) || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 2), ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(regexp_extract(trim(date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 3), ''), '1'), 2, '0'), '%Y-%m-%d')::DATE END, current_date), '%Y-%m-%d') AS date_to
FROM (SELECT e.*, companies[i].company_name AS company_name, companies[i].date_from AS date_from,
           companies[i].date_to AS date_to, CAST(i AS INTEGER) AS job_pos
    FROM (SELECT *, unnest(CASE WHEN coalesce(len(companies), 0) > 0 THEN generate_series(1, len(companies))
                                ELSE [NULL::BIGINT] END) AS i FROM profile_events) e)
WHERE job_pos IS NOT NULL
