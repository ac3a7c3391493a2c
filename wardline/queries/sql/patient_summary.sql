WITH admitted AS (
    SELECT patient_id, count(*) AS stays, count(*) FILTER (ward = 'Emergency') AS er_stays,
           max(admit_ts) AS last_admit_ts
    FROM (${fact_admissions}) GROUP BY ALL
), readmitted AS (
    SELECT patient_id, count(*) FILTER (is_30day_readmission) AS readmissions
    FROM (${readmission_flags}) GROUP BY ALL
), bedded AS (
    SELECT patient_id, count(*) AS events,
           count(DISTINCT bed_id) FILTER (status = 'OCCUPIED') AS beds
    FROM (${fact_bed_utilization}) GROUP BY ALL
), diagnosed AS (
    SELECT patient_id, count(*) AS records, count(DISTINCT icd10_category) AS categories
    FROM (${diagnosis_records}) GROUP BY ALL
)
SELECT patient_id,
       coalesce(stays, 0) AS stays,
       coalesce(er_stays, 0) AS er_stays,
       coalesce(readmissions, 0) AS readmissions_30day,
       last_admit_ts,
       coalesce(events, 0) AS bed_events,
       coalesce(beds, 0) AS beds_occupied,
       coalesce(records, 0) AS diagnoses,
       coalesce(categories, 0) AS diagnosis_categories
FROM admitted
FULL JOIN readmitted USING (patient_id)
FULL JOIN bedded USING (patient_id)
FULL JOIN diagnosed USING (patient_id)
WHERE patient_id IS NOT NULL
