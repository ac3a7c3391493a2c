SELECT event_id, bed_id, ward, status, patient_id,
       (SELECT ${event_time} FROM (SELECT event_timestamp AS text)) AS event_ts,
       CAST(status = 'OCCUPIED' AS INTEGER) AS is_occupied
FROM bronze_bed_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at, raw_json) = 1
