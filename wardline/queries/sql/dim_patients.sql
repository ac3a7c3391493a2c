SELECT patient_id, patient_name, age, gender, insurance_type,
       TIMESTAMP '2025-07-01 06:00:00' AS updated_at
FROM bronze_admissions
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY admit_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, loaded_at, raw_json DESC
) = 1
