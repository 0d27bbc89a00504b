-- Per month, each person's truly most similar peer by Jaccard of latest companies, among peers sharing an item.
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
occ AS (SELECT month, kind, person_id, unnest(items) AS item FROM item_sets WHERE kind = 'companies'),
shared AS (
    SELECT a.month, a.person_id AS person, b.person_id AS other, count(*) AS inter
    FROM occ a JOIN occ b ON a.month = b.month AND a.item = b.item AND a.person_id <> b.person_id
    GROUP BY a.month, a.person_id, b.person_id
),
sizes AS (SELECT month, person_id, len(items) AS n FROM item_sets WHERE kind = 'companies'),
scored AS (
    SELECT s.month, s.person, s.other, s.inter / (x.n + y.n - s.inter)::DOUBLE AS jaccard
    FROM shared s JOIN sizes x ON s.month = x.month AND s.person = x.person_id
                  JOIN sizes y ON s.month = y.month AND s.other = y.person_id
)
SELECT month, person, other AS most_similar_person, jaccard FROM scored
QUALIFY row_number() OVER (PARTITION BY month, person ORDER BY jaccard DESC, other) = 1
