-- Each person's longest job of their latest event; job dates read leniently, open ends at today.
WITH latest AS (SELECT * EXCLUDE (rn, day) FROM (
    SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day,
           row_number() OVER (PARTITION BY person_id ORDER BY CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END DESC NULLS LAST, event_seq DESC) AS rn
    FROM profile_events WHERE person_id IS NOT NULL) WHERE rn = 1),
jobs AS (SELECT person_id, name, j.company_name AS company, CASE WHEN regexp_full_match(trim(j.date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?') THEN try_strptime(regexp_extract(trim(j.date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 1) || '-' || lpad(coalesce(nullif(regexp_extract(trim(j.date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 2), ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(regexp_extract(trim(j.date_from), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 3), ''), '1'), 2, '0'), '%Y-%m-%d')::DATE END AS a, coalesce(CASE WHEN regexp_full_match(trim(j.date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?') THEN try_strptime(regexp_extract(trim(j.date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 1) || '-' || lpad(coalesce(nullif(regexp_extract(trim(j.date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 2), ''), '1'), 2, '0') || '-' || lpad(coalesce(nullif(regexp_extract(trim(j.date_to), '(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?', 3), ''), '1'), 2, '0'), '%Y-%m-%d')::DATE END, current_date) AS b
         FROM (SELECT person_id, name, unnest(companies) AS j FROM latest)),
timed AS (SELECT *, CASE WHEN b >= a AND (a + to_months(((year(b) - year(a)) * 12 + month(b) - month(a)))) > b THEN ((year(b) - year(a)) * 12 + month(b) - month(a)) - 1 WHEN b < a AND (a + to_months(((year(b) - year(a)) * 12 + month(b) - month(a)))) < b THEN ((year(b) - year(a)) * 12 + month(b) - month(a)) + 1 ELSE ((year(b) - year(a)) * 12 + month(b) - month(a)) END AS m FROM jobs WHERE a IS NOT NULL)
SELECT person_id, name, company, CAST(m AS INTEGER) AS total_months, format('{}y {}m {}d', trunc(m / 12)::BIGINT, (m - 12 * trunc(m / 12))::BIGINT, datediff('day', (a + to_months(m))::DATE, b)) AS duration
FROM timed
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY m DESC, a, company NULLS FIRST, b) = 1
