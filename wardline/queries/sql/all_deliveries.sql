-- The rows of the three raw tables, with their event columns as one JSON object.
SELECT 'bronze_admissions' AS table_name, event_id, admit_timestamp AS text, raw_json,
       make_timestamp(epoch_us(loaded_at)) AS loaded_at,
       to_json(struct_pack(*COLUMNS(* EXCLUDE (raw_json, loaded_at)))) AS event
FROM bronze_admissions
UNION ALL
SELECT 'bronze_bed_events', event_id, event_timestamp, raw_json,
       make_timestamp(epoch_us(loaded_at)),
       to_json(struct_pack(*COLUMNS(* EXCLUDE (raw_json, loaded_at))))
FROM bronze_bed_events
UNION ALL
SELECT 'bronze_diagnoses', event_id, recorded_at, raw_json,
       make_timestamp(epoch_us(loaded_at)),
       to_json(struct_pack(*COLUMNS(* EXCLUDE (raw_json, loaded_at))))
FROM bronze_diagnoses
