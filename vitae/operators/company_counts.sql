-- Exact job entries per employer name over all events.
SELECT j.company_name AS company, count(*) AS estimated_count
FROM (SELECT unnest(companies) AS j FROM profile_events)
GROUP BY j.company_name
