-- People with a job at an employer sharing a word with 'systems' that overlaps 2015-01-01 .. today.
SELECT person_id, list_filter(experiences, lambda x: (x.company_name IS NOT NULL AND list_has_any(regexp_extract_all(lower(x.company_name), '[\p{L}\p{Nd}]+'), regexp_extract_all(lower('systems'), '[\p{L}\p{Nd}]+')) AND coalesce(CASE WHEN length(x.date_from) = 10 AND regexp_full_match(x.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_from, '%Y-%m-%d')::DATE END <= current_date AND CASE WHEN length(x.date_to) = 10 AND regexp_full_match(x.date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_to, '%Y-%m-%d')::DATE END >= DATE '2015-01-01', false))) AS experiences
FROM snapshot_docs
WHERE len(list_filter(experiences, lambda x: (x.company_name IS NOT NULL AND list_has_any(regexp_extract_all(lower(x.company_name), '[\p{L}\p{Nd}]+'), regexp_extract_all(lower('systems'), '[\p{L}\p{Nd}]+')) AND coalesce(CASE WHEN length(x.date_from) = 10 AND regexp_full_match(x.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_from, '%Y-%m-%d')::DATE END <= current_date AND CASE WHEN length(x.date_to) = 10 AND regexp_full_match(x.date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x.date_to, '%Y-%m-%d')::DATE END >= DATE '2015-01-01', false)))) > 0
