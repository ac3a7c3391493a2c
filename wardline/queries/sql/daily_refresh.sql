-- Each inner WITH gives a table's name to what that table holds after the stage before.
WITH all_messages AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM feed_messages
    UNION ALL
    SELECT NULL, topic, msg_key, msg_value, received_at FROM (${published_messages})
)
FROM (
    WITH feed_messages AS (FROM all_messages),
         admissions AS (${old_and_new_admissions}),
         bed_events AS (${old_and_new_bed_events})
    FROM (
        WITH bronze_admissions AS (FROM admissions), bronze_bed_events AS (FROM bed_events)
        FROM (${gold_refresh})
    )
)
