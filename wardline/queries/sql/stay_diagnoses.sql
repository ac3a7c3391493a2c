WITH pairs AS (
    SELECT stay.event_id, patient_id, stay.diagnosis_code AS admitting_code,
           recorded_ts, record.event_id AS record_id, record.diagnosis_code AS code,
           recorded_ts < admit_ts AS is_prior,
           recorded_ts BETWEEN admit_ts AND coalesce(discharge_ts, 'infinity') AS is_within
    FROM (${fact_admissions}) AS stay
    LEFT JOIN (${diagnosis_records}) AS record USING (patient_id)
    WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
)
SELECT event_id, patient_id, admitting_code,
       first(code ORDER BY recorded_ts DESC, record_id DESC NULLS LAST) FILTER (is_prior)
           AS prior_code,
       count(*) FILTER (is_within) AS diagnoses_in_stay,
       first(code ORDER BY recorded_ts DESC, record_id DESC NULLS LAST) FILTER (is_within)
           AS final_code
FROM pairs
GROUP BY ALL
