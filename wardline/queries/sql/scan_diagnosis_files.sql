SELECT file_id,
       payload ->> 'event_id' AS event_id,
       payload ->> 'patient_id' AS patient_id,
       payload ->> 'diagnosis_code' AS diagnosis_code,
       payload ->> 'diagnosis_desc' AS diagnosis_desc,
       payload ->> 'icd10_category' AS icd10_category,
       payload ->> 'recorded_at' AS recorded_at
FROM (${file_records})
WHERE feed = 'diagnoses'
