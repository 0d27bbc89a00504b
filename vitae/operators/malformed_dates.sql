-- Present date values and those not shaped yyyy-MM-dd, per date field.
WITH jobs AS (SELECT unnest(companies) AS j FROM profile_events)
SELECT 'last_update' AS field, count(last_update) AS checked, count(*) FILTER (WHERE (last_update IS NOT NULL AND NOT (length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))) AS malformed FROM profile_events
UNION ALL
SELECT 'date', count(date), count(*) FILTER (WHERE (date IS NOT NULL AND NOT (length(date) = 10 AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))) FROM profile_events
UNION ALL
SELECT 'date_from', count(j.date_from), count(*) FILTER (WHERE (j.date_from IS NOT NULL AND NOT (length(j.date_from) = 10 AND regexp_full_match(j.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))) FROM jobs
UNION ALL
SELECT 'date_to', count(j.date_to), count(*) FILTER (WHERE (j.date_to IS NOT NULL AND NOT (length(j.date_to) = 10 AND regexp_full_match(j.date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))) FROM jobs
