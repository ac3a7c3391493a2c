SELECT message_id,
       payload ->> 'event_id' AS event_id,
       payload ->> 'bed_id' AS bed_id,
       payload ->> 'ward' AS ward,
       payload ->> 'status' AS status,
       payload ->> 'patient_id' AS patient_id,
       payload ->> 'event_timestamp' AS event_timestamp,
       msg_value AS raw_json,
       received_at AS loaded_at
FROM (${classified_messages})
WHERE topic = 'hospital.bed_events' AND reason IS NULL
