SELECT bed_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS event_count, count(*) FILTER (status = 'OCCUPIED') AS occupied_count
FROM (
    SELECT *,
           count(*) FILTER (event_ts > prev_event_ts + INTERVAL 5 MINUTES)
               OVER (PARTITION BY bed_id ORDER BY event_no) AS burst_no
    FROM (${ordered_bed_events})
)
GROUP BY bed_id, burst_no
HAVING count(*) >= 5
