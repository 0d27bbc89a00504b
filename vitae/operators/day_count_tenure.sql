-- Every stored job with a readable start: day count and a 365/30-day label.
SELECT person_id, job_pos, company_name AS company, CAST(n AS INTEGER) AS days,
       format('{}y {}m {}d', floor(n / 365)::BIGINT, floor((((n % 365) + 365) % 365) / 30)::BIGINT, (((n % 30) + 30) % 30)::BIGINT) AS duration
FROM (SELECT *, datediff('day', a, b) AS n FROM (
        SELECT *, CASE WHEN length(date_from) = 10 AND regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_from, '%Y-%m-%d')::DATE END AS a, coalesce(CASE WHEN length(date_to) = 10 AND regexp_full_match(date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_to, '%Y-%m-%d')::DATE END, current_date) AS b FROM (SELECT d.*, CAST(i AS INTEGER) AS job_pos, experiences[i].company_name AS company_name,
           experiences[i].date_from AS date_from, experiences[i].date_to AS date_to
    FROM (SELECT * EXCLUDE (experiences), experiences,
                 unnest(generate_series(1, len(experiences))) AS i FROM snapshot_docs WHERE len(experiences) > 0) d)) WHERE a IS NOT NULL)
