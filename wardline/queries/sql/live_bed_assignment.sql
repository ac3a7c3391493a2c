WITH occupations AS (
    SELECT patient_id, bed_id, event_ts AS occupied_ts
    FROM (${fact_bed_utilization})
    WHERE status = 'OCCUPIED' AND bed_id IS NOT NULL
)
SELECT event_id, stay.patient_id, ward, admit_ts, bed_id, occupied_ts,
       date_diff('microsecond', admit_ts, occupied_ts) / 60e6 AS wait_minutes
FROM (${fact_admissions}) AS stay
LEFT JOIN occupations
    ON occupations.patient_id = stay.patient_id
    AND occupied_ts BETWEEN admit_ts AND admit_ts + INTERVAL 4 HOURS
WHERE stay.patient_id IS NOT NULL AND admit_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY occupied_ts, bed_id) = 1
