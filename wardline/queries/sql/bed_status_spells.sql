SELECT bed_id, spell_no, status,
       first(ward ORDER BY event_no) AS ward,
       min(event_ts) AS start_ts,
       lead(min(event_ts)) OVER (PARTITION BY bed_id ORDER BY spell_no) AS end_ts,
       count(*) AS event_count
FROM (
    SELECT *,
           count(*) FILTER (event_no = 1 OR status IS DISTINCT FROM prev_status)
               OVER (PARTITION BY bed_id ORDER BY event_no) AS spell_no
    FROM (${ordered_bed_events})
)
GROUP BY bed_id, spell_no, status
