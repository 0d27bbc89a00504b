-- Records that cannot become a person's event: not a JSON object, or no JSON string person_id.
WITH r AS (SELECT DISTINCT topic_partition, msg_offset, msg_value FROM profile_messages),
k AS (SELECT *, coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) END = 'OBJECT', false) AS is_object FROM r)
SELECT topic_partition, msg_offset,
       CASE WHEN NOT is_object THEN 'malformed' ELSE 'missing_person_id' END AS reason,
       msg_value
FROM k
WHERE NOT is_object
   OR coalesce(CASE WHEN is_object THEN json_type(msg_value, '$.person_id') END, '') <> 'VARCHAR'
