WITH stays AS (${fact_admissions})
SELECT event_id, bed_id, ward, patient_id, event_ts,
       CASE
           WHEN patient_id IS NULL THEN 'no_patient'
           WHEN patient_id IN (SELECT patient_id FROM stays) THEN 'outside_stay'
           ELSE 'never_admitted'
       END AS reason
FROM (${fact_bed_utilization}) AS occupation
WHERE status = 'OCCUPIED' AND event_ts IS NOT NULL AND NOT EXISTS (
    FROM stays
    WHERE stays.patient_id = occupation.patient_id
        AND event_ts BETWEEN admit_ts AND coalesce(discharge_ts, 'infinity')
)
