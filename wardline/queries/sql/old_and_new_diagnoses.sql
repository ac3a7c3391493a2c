SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM bronze_diagnoses
UNION ALL
SELECT * EXCLUDE (message_id) FROM (${ingest_diagnoses})
