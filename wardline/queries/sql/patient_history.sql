WITH marked AS (
    SELECT *,
           (patient_name, gender, insurance_type)
               IS DISTINCT FROM lag((patient_name, gender, insurance_type)) OVER history AS is_new
    FROM (${full_stays})
    WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY admit_ts, event_id NULLS LAST)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (is_new) OVER history AS INTEGER) AS version_no
    FROM marked
    WINDOW history AS (PARTITION BY patient_id ORDER BY admit_ts, event_id NULLS LAST)
)
SELECT patient_id, version_no, patient_name, gender, insurance_type,
       min(admit_ts) AS valid_from,
       lead(min(admit_ts)) OVER (PARTITION BY patient_id ORDER BY version_no) AS valid_to,
       count(*) AS stay_count
FROM numbered
GROUP BY patient_id, version_no, patient_name, gender, insurance_type
