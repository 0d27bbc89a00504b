-- Distinct flat jobs whose employer name contains 'labs', ignoring case.
SELECT DISTINCT person_id, name, company_name AS company, date_from, date_to, skills_after_list
FROM (SELECT d.*, CAST(i AS INTEGER) AS job_pos, experiences[i].company_name AS company_name,
           experiences[i].date_from AS date_from, experiences[i].date_to AS date_to
    FROM (SELECT * EXCLUDE (experiences), experiences,
                 unnest(generate_series(1, len(experiences))) AS i FROM snapshot_docs WHERE len(experiences) > 0) d)
WHERE lower(company_name) LIKE '%' || lower('labs') || '%'
