SELECT bed_id, ward, status, patient_id, ${event_time} AS event_ts
FROM (SELECT *, event_timestamp AS text FROM bronze_bed_events)
WHERE bed_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bed_id ORDER BY event_ts DESC, event_id DESC NULLS LAST, loaded_at, raw_json
) = 1
