-- Top 20 skills of each month by occurrence; ties by skill code point, null skill last.
WITH ev AS (
    SELECT *,
        CASE WHEN length(last_update) = 10
                  AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day
    FROM profile_events
), occ AS (
    SELECT strftime(day, '%Y-%m') AS month, unnest(skills_after) AS skill
    FROM ev WHERE day IS NOT NULL
), counted AS (
    SELECT month, skill, count(*) AS count FROM occ GROUP BY month, skill
)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, skill ASC NULLS LAST) AS INTEGER) AS rank,
       skill, count
FROM counted
QUALIFY rank <= 20
