-- People listing 'go ops' as a whole skill, ignoring case, stored skills stripped of white space.
SELECT person_id FROM snapshot_docs
WHERE len(list_filter(skills_after_list, lambda e: lower(regexp_replace(e, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g')) = lower('go ops'))) > 0
