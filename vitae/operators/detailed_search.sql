-- Distinct matching jobs of documents with a 'systems' job overlapping 2015-01-01 .. today, with day-count durations.
WITH found AS (SELECT * REPLACE (list_filter(experiences, lambda x: (x.company_name IS NOT NULL AND list_has_any(regexp_extract_all(lower(x.company_name), '[\p{L}\p{Nd}]+'), regexp_extract_all(lower('systems'), '[\p{L}\p{Nd}]+')) AND coalesce(CASE WHEN length(x.date_from) = 10 AND regexp_full_match(x.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_from, '%Y-%m-%d')::DATE END <= current_date AND CASE WHEN length(x.date_to) = 10 AND regexp_full_match(x.date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_to, '%Y-%m-%d')::DATE END >= DATE '2015-01-01', false))) AS experiences) FROM snapshot_docs
    WHERE len(list_filter(experiences, lambda x: (x.company_name IS NOT NULL AND list_has_any(regexp_extract_all(lower(x.company_name), '[\p{L}\p{Nd}]+'), regexp_extract_all(lower('systems'), '[\p{L}\p{Nd}]+')) AND coalesce(CASE WHEN length(x.date_from) = 10 AND regexp_full_match(x.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_from, '%Y-%m-%d')::DATE END <= current_date AND CASE WHEN length(x.date_to) = 10 AND regexp_full_match(x.date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_to, '%Y-%m-%d')::DATE END >= DATE '2015-01-01', false)))) > 0),
jobs AS (SELECT DISTINCT person_id, name, j.company_name AS company, j.date_from AS date_from, j.date_to AS date_to, skills_after_list
         FROM (SELECT *, unnest(experiences) AS j FROM found)),
timed AS (SELECT *, datediff('day', CASE WHEN length(date_from) = 10 AND regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_from, '%Y-%m-%d')::DATE END, coalesce(CASE WHEN length(date_to) = 10 AND regexp_full_match(date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_to, '%Y-%m-%d')::DATE END, current_date)) AS n FROM jobs)
SELECT person_id, name, company, date_from, date_to,
       CASE WHEN n IS NOT NULL THEN format('{}y {}m {}d', floor(n / 365)::BIGINT, floor((((n % 365) + 365) % 365) / 30)::BIGINT, (((n % 30) + 30) % 30)::BIGINT) END AS duration,
       skills_after_list, CAST(coalesce(len(skills_after_list), 0) AS INTEGER) AS skills_count
FROM timed
