SELECT *,
       row_number() OVER history AS event_no,
       lag(status) OVER history AS prev_status,
       lag(event_ts) OVER history AS prev_event_ts,
       lead(event_ts) OVER history AS next_event_ts
FROM (${fact_bed_utilization})
WHERE bed_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW history AS (PARTITION BY bed_id ORDER BY event_ts, event_id NULLS LAST)
