-- Stored jobs whose employer name shares a word with 'systems'.
SELECT person_id, job_pos, company_name FROM (SELECT d.*, CAST(i AS INTEGER) AS job_pos, experiences[i].company_name AS company_name,
           experiences[i].date_from AS date_from, experiences[i].date_to AS date_to
    FROM (SELECT * EXCLUDE (experiences), experiences,
                 unnest(generate_series(1, len(experiences))) AS i FROM snapshot_docs WHERE len(experiences) > 0) d)
WHERE company_name IS NOT NULL AND list_has_any(regexp_extract_all(lower(company_name), '[\p{L}\p{Nd}]+'), regexp_extract_all(lower('systems'), '[\p{L}\p{Nd}]+'))
