-- The first 100 stored documents in person_id order.
SELECT person_id, name, profile_text, current_status, last_update, new_skill, experiences, skills_before_list, skills_after_list
FROM snapshot_docs ORDER BY person_id LIMIT 100
