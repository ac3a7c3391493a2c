SELECT *, least(next_event_ts, TIMESTAMP '2025-07-01') AS held_until
FROM (${ordered_bed_events})
WHERE event_ts < held_until
