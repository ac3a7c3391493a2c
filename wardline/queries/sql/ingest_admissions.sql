SELECT message_id,
       payload ->> 'event_id' AS event_id,
       payload ->> 'patient_id' AS patient_id,
       coalesce(payload ->> 'patient_name', '') AS patient_name,
       coalesce(TRY_CAST(payload ->> 'age' AS INTEGER), 0) AS age,
       payload ->> 'gender' AS gender,
       payload ->> 'ward' AS ward,
       payload ->> 'admit_timestamp' AS admit_timestamp,
       payload ->> 'discharge_ts' AS discharge_ts,
       payload ->> 'diagnosis_code' AS diagnosis_code,
       payload ->> 'physician_id' AS physician_id,
       payload ->> 'insurance_type' AS insurance_type,
       msg_value AS raw_json,
       received_at AS loaded_at
FROM (${classified_messages})
WHERE topic = 'hospital.admissions' AND reason IS NULL
