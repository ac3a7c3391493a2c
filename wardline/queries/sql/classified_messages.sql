SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
       CASE
           WHEN topic IS NULL
               OR topic NOT IN ('hospital.admissions', 'hospital.bed_events', 'hospital.diagnoses')
               THEN 'unknown_topic'
           WHEN msg_value IS NULL OR regexp_full_match(msg_value, '[ \t\r\n]*') THEN 'empty'
           WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
           WHEN topic = 'hospital.admissions' AND json_type(payload, '$.age') <> 'NULL'
               AND (json_type(payload, '$.age') NOT IN ('BIGINT', 'UBIGINT')
                    OR TRY_CAST(payload ->> 'age' AS INTEGER) IS NULL)
               THEN 'malformed'
       END AS reason
FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS payload FROM feed_messages)
