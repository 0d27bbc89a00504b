-- The monthly report's content computed per calendar year.
WITH ev AS (SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM profile_events),
latest AS (
    SELECT * FROM (SELECT *, strftime(day, '%Y') AS year,
                          row_number() OVER (PARTITION BY strftime(day, '%Y'), person_id ORDER BY day DESC, event_seq DESC) AS rn
                   FROM ev WHERE person_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1
),
sets AS (
    SELECT year, 'skills' AS kind, person_id,
           list_sort(list_distinct(list_filter(skills_after, lambda x: x IS NOT NULL))) AS items FROM latest
    UNION ALL
    SELECT year, 'companies' AS kind, person_id,
           list_sort(list_distinct(list_filter(list_transform(companies, lambda x: x.company_name), lambda x: x IS NOT NULL))) FROM latest
),
item_sets AS (SELECT * FROM sets WHERE len(items) > 0),
sig AS (SELECT year, kind, person_id, items, [list_min(list_transform(items, lambda x: ('0x' || substr(md5('0' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('1' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('2' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('3' || ':' || x), 1, 15))::BIGINT)), list_min(list_transform(items, lambda x: ('0x' || substr(md5('4' || ':' || x), 1, 15))::BIGINT))] AS signature FROM item_sets),
pos AS (SELECT year, kind, person_id, items, unnest(range(5)) AS p, unnest(signature) AS h FROM sig),
pairs AS (
    SELECT DISTINCT a.year, a.kind, a.person_id AS person, b.person_id AS other,
           len(list_intersect(a.items, b.items)) / len(list_distinct(list_concat(a.items, b.items)))::DOUBLE AS jaccard
    FROM pos a JOIN pos b ON a.year = b.year AND a.kind = b.kind AND a.p = b.p AND a.h = b.h
    WHERE a.person_id <> b.person_id
),
nearest AS (
    SELECT year, kind, person, other AS most_similar_person FROM pairs
    QUALIFY row_number() OVER (PARTITION BY year, kind, person ORDER BY jaccard DESC, other) = 1
),
d AS (SELECT *, strftime(day, '%Y') AS year FROM ev WHERE day IS NOT NULL),
periods AS (SELECT DISTINCT year FROM d),
sk AS (
    SELECT year, skill, count, row_number() OVER (PARTITION BY year ORDER BY count DESC, skill ASC NULLS LAST) AS rank
    FROM (SELECT year, skill, count(*) AS count FROM (SELECT year, unnest(skills_after) AS skill FROM d) GROUP BY year, skill)
    QUALIFY rank <= 20
),
co AS (
    SELECT year, company, count, row_number() OVER (PARTITION BY year ORDER BY count DESC, company ASC NULLS LAST) AS rank
    FROM (SELECT year, j.company_name AS company, count(*) AS count FROM (SELECT year, unnest(companies) AS j FROM d) GROUP BY year, j.company_name)
    QUALIFY rank <= 10
),
skl AS (SELECT year, list({'skill': skill, 'count': count} ORDER BY rank) AS l FROM sk GROUP BY year),
col AS (SELECT year, list({'company': company, 'count': count} ORDER BY rank) AS l FROM co GROUP BY year),
simc AS (SELECT year, list({'person': person, 'most_similar_person': most_similar_person} ORDER BY person) AS l FROM nearest WHERE kind = 'companies' GROUP BY year),
sims AS (SELECT year, list({'person': person, 'most_similar_person': most_similar_person} ORDER BY person) AS l FROM nearest WHERE kind = 'skills' GROUP BY year),
bs AS (SELECT year, person_id FROM latest
       QUALIFY row_number() OVER (PARTITION BY year ORDER BY coalesce(len(skills_after), 0) DESC, person_id) = 1),
bc AS (SELECT year, person_id FROM latest
       QUALIFY row_number() OVER (PARTITION BY year ORDER BY
           coalesce(len(list_distinct(list_transform(companies, lambda x: x.company_name))), 0)
           + CASE WHEN len(list_filter(list_transform(companies, lambda x: x.company_name), lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END DESC,
           person_id) = 1)
SELECT p.year,
       coalesce(skl.l, []) AS skills_people_count,
       coalesce(col.l, []) AS companies_people_count,
       coalesce(simc.l, []) AS similarity_by_company,
       coalesce(sims.l, []) AS similarity_by_skills,
       bs.person_id AS best_person_in_year_by_skills,
       bc.person_id AS best_person_in_year_by_company
FROM periods p
LEFT JOIN skl ON p.year = skl.year LEFT JOIN col ON p.year = col.year
LEFT JOIN simc ON p.year = simc.year LEFT JOIN sims ON p.year = sims.year
LEFT JOIN bs ON p.year = bs.year LEFT JOIN bc ON p.year = bc.year
