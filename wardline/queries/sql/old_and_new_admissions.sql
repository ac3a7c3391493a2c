SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM bronze_admissions
UNION ALL
SELECT * EXCLUDE (message_id) FROM (${ingest_admissions})
