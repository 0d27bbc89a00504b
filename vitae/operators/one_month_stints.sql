-- Each job's end set to one month after a real yyyy-MM-dd start, clamped to the month's end.
SELECT event_seq, job_pos, company_name, date_from,
       CASE WHEN CASE WHEN length(date_from) = 10 AND regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_from, '%Y-%m-%d')::DATE END IS NOT NULL
            THEN strftime(CASE WHEN length(date_from) = 10 AND regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_from, '%Y-%m-%d')::DATE END + INTERVAL 1 MONTH, '%Y-%m-%d') ELSE date_to END AS date_to
FROM (SELECT e.*, companies[i].company_name AS company_name, companies[i].date_from AS date_from,
           companies[i].date_to AS date_to, CAST(i AS INTEGER) AS job_pos
    FROM (SELECT *, unnest(CASE WHEN coalesce(len(companies), 0) > 0 THEN generate_series(1, len(companies))
                                ELSE [NULL::BIGINT] END) AS i FROM profile_events) e)
WHERE job_pos IS NOT NULL
