-- Position of each event when ordered by date, person_id (nulls first) and event_seq.
SELECT event_seq, row_number() OVER (ORDER BY date ASC NULLS FIRST, person_id ASC NULLS FIRST, event_seq) AS replay_pos, date, person_id
FROM profile_events
