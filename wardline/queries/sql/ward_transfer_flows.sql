WITH stays AS (${fact_admissions}), moves AS (
    SELECT patient_id, ward AS from_ward, event_ts,
           lead(ward) OVER history AS to_ward, lead(event_ts) OVER history AS moved_ts
    FROM (${fact_bed_utilization})
    WHERE status = 'OCCUPIED'
        AND patient_id IS NOT NULL AND ward IS NOT NULL AND event_ts IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY event_ts, event_id NULLS LAST)
)
SELECT from_ward, to_ward,
       count(*) AS transfers,
       count(DISTINCT patient_id) AS patients,
       avg(date_diff('microsecond', event_ts, moved_ts)) / 3600e6 AS avg_hours_before
FROM moves
WHERE from_ward <> to_ward AND EXISTS (
    FROM stays
    WHERE stays.patient_id = moves.patient_id
        AND admit_ts <= event_ts AND moved_ts <= coalesce(discharge_ts, 'infinity')
)
GROUP BY ALL
