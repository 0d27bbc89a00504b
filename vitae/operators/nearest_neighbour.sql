-- Best-scoring MinHash candidate per month, kind and person; ties to the smallest id.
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
sig AS (SELECT month, kind, person_id, items, [list_min(list_transform(items, lambda x: ('0x' || substr(md5('0' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('1' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('2' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('3' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('4' || ':' || x), 1, 15))::BIGINT))] AS signature FROM item_sets),
pos AS (SELECT month, kind, person_id, items, unnest(range(5)) AS p, unnest(signature) AS h FROM sig),
pairs AS (
    SELECT DISTINCT a.month, a.kind, a.person_id AS person, b.person_id AS other,
           len(list_intersect(a.items, b.items)) / len(list_distinct(list_concat(a.items, b.items)))::DOUBLE AS jaccard
    FROM pos a JOIN pos b ON a.month = b.month AND a.kind = b.kind AND a.p = b.p AND a.h = b.h
    WHERE a.person_id <> b.person_id
),
nearest AS (
    SELECT month, kind, person, other AS most_similar_person FROM pairs
    QUALIFY row_number() OVER (PARTITION BY month, kind, person ORDER BY jaccard DESC, other) = 1
)
SELECT month, kind, person, most_similar_person FROM nearest
