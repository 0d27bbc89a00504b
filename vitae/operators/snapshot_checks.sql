-- Identity, job-date shape and placeholder checks of the stored snapshot.
WITH jobs AS (SELECT person_id, unnest(experiences) AS j FROM snapshot_docs),
ids AS (SELECT person_id, count(*) AS n FROM snapshot_docs GROUP BY person_id)
SELECT (SELECT count(*) FROM snapshot_docs) AS docs,
       (SELECT count(*) FROM ids WHERE n > 1) AS repeated_ids,
       (SELECT count(*) FILTER (WHERE (j.date_from IS NOT NULL AND NOT (length(j.date_from) = 10 AND regexp_full_match(j.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))) + count(*) FILTER (WHERE (j.date_to IS NOT NULL AND NOT (length(j.date_to) = 10 AND regexp_full_match(j.date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))) FROM jobs) AS bad_job_dates,
       (SELECT count(*) FILTER (WHERE j.company_name IS NULL AND j.date_from IS NULL) FROM jobs) AS placeholder_jobs,
       (SELECT count(*) FROM snapshot_docs
         WHERE len(list_filter(experiences, lambda x: x.company_name IS NOT NULL OR x.date_from IS NOT NULL)) = 0) AS docs_without_real_jobs,
       (SELECT count(*) FILTER (WHERE (last_update IS NOT NULL AND NOT (length(last_update) = 10 AND regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}')))) FROM snapshot_docs) AS last_update_bad
