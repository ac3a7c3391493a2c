SELECT event_id, patient_id, diagnosis_code, diagnosis_desc,
       split_part(diagnosis_code, '.', 1) AS icd10_category,
       diagnosis_codes.diagnosis_code IS NOT NULL AS is_known_code
FROM (${fact_admissions}) LEFT JOIN diagnosis_codes USING (diagnosis_code)
