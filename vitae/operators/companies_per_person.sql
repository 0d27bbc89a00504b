-- Latest event per person with distinct employer names in order of first appearance.
WITH latest AS (SELECT * EXCLUDE (rn, day) FROM (
    SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day,
           row_number() OVER (PARTITION BY person_id ORDER BY CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END DESC NULLS LAST, event_seq DESC) AS rn
    FROM profile_events WHERE person_id IS NOT NULL) WHERE rn = 1),
jobs AS (
    SELECT person_id, i, companies[i].company_name AS cn
    FROM (SELECT person_id, companies, unnest(generate_series(1, len(companies))) AS i
          FROM latest WHERE len(companies) > 0)
),
firsts AS (SELECT person_id, cn, min(i) AS first_i FROM jobs GROUP BY person_id, cn),
names AS (SELECT person_id, list(cn ORDER BY first_i) AS company_names FROM firsts GROUP BY person_id)
SELECT l.person_id, l.event_seq,
       coalesce(n.company_names, []::VARCHAR[]) AS company_names,
       CAST(coalesce(len(n.company_names), 0) AS INTEGER) AS companies_count
FROM latest l LEFT JOIN names n ON l.person_id = n.person_id
