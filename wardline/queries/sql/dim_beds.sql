WITH events AS (FROM (${fact_bed_utilization}) WHERE bed_id IS NOT NULL),
homes AS (
    SELECT bed_id, ward AS home_ward FROM events WHERE ward IS NOT NULL
    GROUP BY bed_id, ward
    QUALIFY row_number() OVER (PARTITION BY bed_id ORDER BY count(*) DESC, ward) = 1
)
SELECT bed_id, home_ward, count(DISTINCT ward) AS wards_seen_in, count(*) AS status_events,
       count(*) FILTER (status = 'OCCUPIED') AS occupations,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM events LEFT JOIN homes USING (bed_id)
GROUP BY bed_id, home_ward
