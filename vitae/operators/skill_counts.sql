-- Exact occurrences of each skill over all events; null elements form their own group.
SELECT skill, count(*) AS estimated_count
FROM (SELECT unnest(skills_after) AS skill FROM profile_events)
GROUP BY skill
