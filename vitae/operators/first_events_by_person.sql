-- The first 1000 event rows ordered by person_id (null first), then event_seq.
SELECT * FROM profile_events ORDER BY person_id ASC NULLS FIRST, event_seq LIMIT 1000
