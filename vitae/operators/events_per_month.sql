-- Events per month; undated events form the null month.
SELECT strftime(day, '%Y-%m') AS month, count(*) AS events
FROM (SELECT CASE WHEN length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update, '%Y-%m-%d')::DATE END AS day FROM profile_events)
GROUP BY 1
