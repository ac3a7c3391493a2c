SELECT message_id,
       payload ->> 'event_id' AS event_id,
       payload ->> 'patient_id' AS patient_id,
       payload ->> 'diagnosis_code' AS diagnosis_code,
       coalesce(payload ->> 'diagnosis_desc', '') AS diagnosis_desc,
       payload ->> 'icd10_category' AS icd10_category,
       payload ->> 'recorded_at' AS recorded_at,
       msg_value AS raw_json,
       received_at AS loaded_at
FROM (${classified_messages})
WHERE topic = 'hospital.diagnoses' AND reason IS NULL
