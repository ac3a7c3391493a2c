WITH routed AS (
    SELECT *, if(reason IS NULL, replace(topic, 'hospital.', 'bronze_'), 'rejects') AS destination,
           CASE destination
               WHEN 'bronze_admissions' THEN payload ->> 'admit_timestamp'
               WHEN 'bronze_bed_events' THEN payload ->> 'event_timestamp'
               WHEN 'bronze_diagnoses' THEN payload ->> 'recorded_at'
           END AS text
    FROM (${classified_messages})
)
SELECT date_trunc('hour', received_at) AS hour_start, destination, count(*) AS messages,
       CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS payload_bytes,
       count(*) FILTER (reason IS NULL AND (payload ->> 'event_id') IS NULL) AS without_id,
       count(*) FILTER (reason IS NULL AND happened IS NULL) AS without_time,
       count(*) FILTER (happened + INTERVAL 1 HOUR < received_at) AS late
FROM (SELECT *, ${event_time} AS happened FROM routed)
GROUP BY hour_start, destination
