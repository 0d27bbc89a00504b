-- Every stored job with a readable start: whole calendar months and a calendar label.
SELECT person_id, job_pos, name, company_name AS company, CAST(m AS INTEGER) AS total_months, format('{}y {}m {}d', trunc(m / 12)::BIGINT, (m - 12 * trunc(m / 12))::BIGINT, datediff('day', (a + to_months(m))::DATE, b)) AS duration
FROM (SELECT *, CASE WHEN b >= a AND (a + to_months(((year(b) - year(a)) * 12 + month(b) - month(a)))) > b THEN ((year(b) - year(a)) * 12 + month(b) - month(a)) - 1 WHEN b < a AND (a + to_months(((year(b) - year(a)) * 12 + month(b) - month(a)))) < b THEN ((year(b) - year(a)) * 12 + month(b) - month(a)) + 1 ELSE ((year(b) - year(a)) * 12 + month(b) - month(a)) END AS m FROM (
        SELECT *, CASE WHEN length(date_from) = 10 AND regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_from, '%Y-%m-%d')::DATE END AS a, coalesce(CASE WHEN length(date_to) = 10 AND regexp_full_match(date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_to, '%Y-%m-%d')::DATE END, current_date) AS b FROM (SELECT d.*, CAST(i AS INTEGER) AS job_pos, experiences[i].company_name AS company_name,
           experiences[i].date_from AS date_from, experiences[i].date_to AS date_to
    FROM (SELECT * EXCLUDE (experiences), experiences,
                 unnest(generate_series(1, len(experiences))) AS i FROM snapshot_docs WHERE len(experiences) > 0) d)) WHERE a IS NOT NULL)
