-- People whose next start day after a job at one employer brought a job at another.
WITH jobs AS (SELECT person_id, j.company_name AS company, CASE WHEN length(j.date_from) = 10 AND regexp_full_match(j.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(j.date_from, '%Y-%m-%d')::DATE END AS day
              FROM (SELECT person_id, unnest(experiences) AS j FROM snapshot_docs)),
ranked AS (SELECT DISTINCT person_id, company, day, dense_rank() OVER (PARTITION BY person_id ORDER BY day) AS place
           FROM jobs WHERE company IS NOT NULL AND day IS NOT NULL)
SELECT a.company AS from_company, b.company AS to_company, count(DISTINCT a.person_id) AS people
FROM ranked a JOIN ranked b ON a.person_id = b.person_id AND b.place = a.place + 1 AND a.company <> b.company
GROUP BY ALL
