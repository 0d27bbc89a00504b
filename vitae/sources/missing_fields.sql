-- Records lacking required keys, listed in the order person_id, name, skills_after, companies, last_update.
WITH r AS (SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset, msg_value FROM profile_messages),
k AS (SELECT topic_partition, msg_offset,
             CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN json_keys(msg_value) ELSE []::VARCHAR[] END AS keys
      FROM r)
SELECT topic_partition, msg_offset,
       list_filter(['person_id', 'name', 'skills_after', 'companies', 'last_update'], lambda x: NOT list_contains(keys, x)) AS missing
FROM k
WHERE len(list_filter(['person_id', 'name', 'skills_after', 'companies', 'last_update'], lambda x: NOT list_contains(keys, x))) > 0
