SELECT event_id, patient_id, diagnosis_code, icd10_category,
       (SELECT ${event_time} FROM (SELECT recorded_at AS text)) AS recorded_ts
FROM bronze_diagnoses
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at, raw_json) = 1
