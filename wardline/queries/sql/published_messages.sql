-- The spacing and escapes of msg_value are not fixed, so compare it as JSON, not as text.
SELECT file_id, record_no,
       'hospital.' || feed AS topic,
       if(feed = 'bed_events', payload ->> 'bed_id', payload ->> 'patient_id') AS msg_key,
       payload ->> 'event_id' AS event_id,
       CAST(payload AS VARCHAR) AS msg_value,
       make_timestamp(epoch_us(written_at) + record_no) AS received_at
FROM (${file_records})
