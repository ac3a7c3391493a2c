WITH latest AS (
    SELECT * FROM bronze_diagnoses
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY recorded_at DESC NULLS LAST, event_id DESC NULLS LAST, loaded_at, raw_json DESC
    ) = 1
), earliest AS (
    SELECT * FROM bronze_diagnoses
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY recorded_at NULLS LAST, event_id NULLS LAST, loaded_at, raw_json
    ) = 1
)
SELECT patient_id,
       latest.diagnosis_code AS current_diagnosis_code,
       latest.diagnosis_desc AS current_diagnosis_desc,
       latest.icd10_category,
       latest.recorded_at AS last_updated,
       earliest.diagnosis_code AS original_diagnosis_code,
       earliest.diagnosis_code <> latest.diagnosis_code AS diagnosis_was_revised
FROM latest LEFT JOIN earliest USING (patient_id)
