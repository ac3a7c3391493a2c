SELECT file_id,
       payload ->> 'event_id' AS event_id,
       payload ->> 'patient_id' AS patient_id,
       payload ->> 'patient_name' AS patient_name,
       CASE WHEN json_type(payload, '$.age') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(payload ->> 'age' AS INTEGER)
       END AS age,
       payload ->> 'gender' AS gender,
       payload ->> 'ward' AS ward,
       payload ->> 'admit_timestamp' AS admit_timestamp,
       payload ->> 'discharge_ts' AS discharge_ts,
       payload ->> 'diagnosis_code' AS diagnosis_code,
       payload ->> 'physician_id' AS physician_id,
       payload ->> 'insurance_type' AS insurance_type
FROM (${file_records})
WHERE feed = 'admissions'
