-- Treats each raw row as a message, and compares its columns with what that message lands as.
WITH feed_messages AS (
    SELECT *, replace(table_name, 'bronze_', 'hospital.') AS topic,
           raw_json AS msg_value, loaded_at AS received_at
    FROM (${all_deliveries})
)
SELECT table_name, payload ->> 'event_id' AS event_id, loaded_at, column_name,
       event ->> column_name AS stored_value,
       coalesce(
           payload ->> column_name,
           CASE WHEN column_name = 'age' THEN '0'
                WHEN column_name IN ('patient_name', 'diagnosis_desc') THEN '' END
       ) AS repaired_value
FROM (SELECT *, unnest(json_keys(event)) AS column_name FROM (${classified_messages}))
WHERE reason IS NULL AND stored_value IS DISTINCT FROM repaired_value
