SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM bronze_bed_events
UNION ALL
SELECT * EXCLUDE (message_id) FROM (${ingest_bed_events})
