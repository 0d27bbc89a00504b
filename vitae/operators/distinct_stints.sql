-- Distinct stored jobs per person.
SELECT DISTINCT person_id, j.company_name AS company_name, j.date_from AS date_from, j.date_to AS date_to
FROM (SELECT person_id, unnest(experiences) AS j FROM snapshot_docs)
