SELECT file_id,
       payload ->> 'event_id' AS event_id,
       payload ->> 'bed_id' AS bed_id,
       payload ->> 'ward' AS ward,
       payload ->> 'status' AS status,
       payload ->> 'patient_id' AS patient_id,
       payload ->> 'event_timestamp' AS event_timestamp
FROM (${file_records})
WHERE feed = 'bed_events'
