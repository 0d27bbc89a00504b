-- Stored jobs overlapping 2015-01-01 .. 2018-12-31, bounds inclusive.
SELECT person_id, job_pos, date_from, date_to FROM (SELECT d.*, CAST(i AS INTEGER) AS job_pos, experiences[i].company_name AS company_name,
           experiences[i].date_from AS date_from, experiences[i].date_to AS date_to
    FROM (SELECT * EXCLUDE (experiences), experiences,
                 unnest(generate_series(1, len(experiences))) AS i FROM snapshot_docs WHERE len(experiences) > 0) d)
WHERE CASE WHEN length(date_from) = 10 AND regexp_full_match(date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_from, '%Y-%m-%d')::DATE END <= DATE '2018-12-31' AND CASE WHEN length(date_to) = 10 AND regexp_full_match(date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_to, '%Y-%m-%d')::DATE END >= DATE '2015-01-01'
