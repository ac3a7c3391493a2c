SELECT if(reason IS NULL, replace(topic, 'hospital.', 'bronze_'), 'rejects') AS destination,
       CAST(received_at AS DATE) AS load_date,
       count(*) AS row_count,
       count(DISTINCT payload ->> 'event_id') FILTER (reason IS NULL) AS distinct_events,
       CAST(coalesce(sum(strlen(msg_value)), 0) AS BIGINT) AS payload_bytes
FROM (${classified_messages})
GROUP BY ALL
