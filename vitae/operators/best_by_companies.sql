-- Per month, the person whose latest state lists the most distinct employer names (a null name counts once).
SELECT month, person_id, companies_count FROM (
    SELECT month, person_id, CAST((coalesce(len(list_distinct(list_transform(companies, lambda x: x.company_name))), 0) + CASE WHEN len(list_filter(list_transform(companies, lambda x: x.company_name), lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END) AS INTEGER) AS companies_count,
           row_number() OVER (PARTITION BY month ORDER BY (coalesce(len(list_distinct(list_transform(companies, lambda x: x.company_name))), 0) + CASE WHEN len(list_filter(list_transform(companies, lambda x: x.company_name), lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END) DESC, person_id) AS r
    FROM (SELECT * FROM (
    SELECT *, strftime(day, '%Y-%m') AS month,
           row_number() OVER (PARTITION BY strftime(day, '%Y-%m'), person_id ORDER BY day DESC, event_seq DESC) AS rn
    FROM (SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM profile_events)
    WHERE person_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1)) WHERE r = 1
