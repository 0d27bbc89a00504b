-- People listing each skill per month, against the month before.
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
item_sets AS (SELECT * FROM sets WHERE len(items) > 0),
counts AS (SELECT month, skill, count(*) AS people FROM (SELECT month, unnest(items) AS skill FROM item_sets WHERE kind = 'skills') GROUP BY ALL),
months AS (SELECT DISTINCT month, strftime(strptime(month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS before FROM counts),
listed AS (SELECT m.month, m.before, c.skill FROM months m JOIN counts c ON c.month IN (m.month, m.before) GROUP BY ALL)
SELECT l.month, l.skill, coalesce(n.people, 0) AS people, coalesce(p.people, 0) AS previous_people,
       coalesce(n.people, 0) - coalesce(p.people, 0) AS change
FROM listed l LEFT JOIN counts n ON n.month = l.month AND n.skill = l.skill
LEFT JOIN counts p ON p.month = l.before AND p.skill = l.skill
