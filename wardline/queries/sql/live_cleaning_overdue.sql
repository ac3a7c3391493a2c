WITH clock AS (SELECT make_timestamp(epoch_us(max(loaded_at))) FROM bronze_bed_events)
SELECT event_id, bed_id, ward, event_ts + INTERVAL 2 HOURS AS due_ts, next_event_ts
FROM (${ordered_bed_events})
WHERE status = 'CLEANING' AND coalesce(next_event_ts, (FROM clock)) > due_ts
