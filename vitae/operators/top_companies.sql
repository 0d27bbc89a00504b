-- Top 10 employers of each month by job entries; ties by name code point, null name last.
WITH ev AS (SELECT *, CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM profile_events),
occ AS (SELECT strftime(day, '%Y-%m') AS month, unnest(companies) AS j FROM ev WHERE day IS NOT NULL),
counted AS (SELECT month, j.company_name AS company, count(*) AS count FROM occ GROUP BY month, j.company_name)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, company ASC NULLS LAST) AS INTEGER) AS rank,
       company, count
FROM counted
QUALIFY rank <= 10
