WITH requoted AS (
    SELECT message_id, reason AS rejected_as, received_at,
           regexp_replace(lower(trim(topic, ' ')), '\.retry$', '') AS topic,
           if(regexp_matches(msg_value, '"|\\'''), msg_value, replace(msg_value, '''', '"'))
               AS msg_value
    FROM (${ingest_rejects})
)
FROM (
    WITH feed_messages AS (
        SELECT * REPLACE (if(
            topic = 'hospital.admissions' AND len(string_split(msg_value, '"age"')) = 2,
            regexp_replace(msg_value, '("age"\s*:\s*)"(-?\d+)"', '\1\2'),
            msg_value
        ) AS msg_value)
        FROM requoted
    )
    SELECT message_id, rejected_as, topic, msg_value, payload ->> 'event_id' AS event_id
    FROM (${classified_messages})
    WHERE reason IS NULL
)
