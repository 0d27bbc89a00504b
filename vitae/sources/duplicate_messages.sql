-- (key, value) pairs sent as at least two distinct records.
WITH r AS (SELECT DISTINCT topic_partition, msg_offset, msg_key, msg_value FROM profile_messages)
SELECT msg_key, msg_value, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM r GROUP BY msg_key, msg_value HAVING count(*) >= 2
