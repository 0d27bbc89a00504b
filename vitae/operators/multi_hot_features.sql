-- Each set as vocabulary size and sorted item indices.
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
vocab AS (
    SELECT month, kind, item, CAST(row_number() OVER (PARTITION BY month, kind ORDER BY item) - 1 AS INTEGER) AS idx
    FROM (SELECT DISTINCT month, kind, unnest(items) AS item FROM item_sets)
),
sizes AS (SELECT month, kind, CAST(count(*) AS INTEGER) AS size FROM vocab GROUP BY month, kind),
idx AS (
    SELECT s.month, s.kind, s.person_id, list(v.idx ORDER BY v.idx) AS indices
    FROM (SELECT month, kind, person_id, unnest(items) AS item FROM item_sets) s
    JOIN vocab v ON s.month = v.month AND s.kind = v.kind AND s.item = v.item
    GROUP BY s.month, s.kind, s.person_id
)
SELECT i.month, i.kind, i.person_id, z.size, i.indices FROM idx i JOIN sizes z ON i.month = z.month AND i.kind = z.kind
