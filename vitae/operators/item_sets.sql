-- Per month, each person's latest distinct skills and employer names, sorted by code point.
WITH ev AS (SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM profile_events),
latest AS (
    SELECT * FROM (SELECT *, strftime(day, '%Y-%m') AS month,
                          row_number() OVER (PARTITION BY strftime(day, '%Y-%m'), person_id ORDER BY day DESC, event_seq DESC) AS rn
                   FROM ev WHERE person_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1
),
sets AS (
    SELECT month, 'skills' AS kind, person_id,
           list_sort(list_distinct(list_filter(skills_after, lambda x: x IS NOT NULL))) AS items FROM latest
    UNION ALL
    SELECT month, 'companies' AS kind, person_id,
           list_sort(list_distinct(list_filter(list_transform(companies, lambda x: x.company_name), lambda x: x IS NOT NULL))) FROM latest
),
item_sets AS (SELECT * FROM sets WHERE len(items) > 0)
SELECT month, kind, person_id, items FROM item_sets
