WITH admissions AS (
    FROM bronze_admissions
    QUALIFY event_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY event_id)
), bed_events AS (
    FROM bronze_bed_events
    QUALIFY event_id IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY event_id)
), corrected AS (
    WITH bronze_admissions AS (FROM admissions), bronze_bed_events AS (FROM bed_events)
    FROM (${gold_refresh})
), reported AS (${gold_refresh})
SELECT coalesce(reported.table_name, corrected.table_name) AS table_name,
       coalesce(reported.report_date, corrected.report_date) AS report_date,
       coalesce(reported.ward, corrected.ward) AS ward,
       reported.volume AS volume_reported, corrected.volume AS volume_corrected,
       reported.flagged AS flagged_reported, corrected.flagged AS flagged_corrected,
       reported.headline AS headline_reported, corrected.headline AS headline_corrected
FROM reported FULL JOIN corrected
    ON reported.table_name = corrected.table_name
    AND reported.report_date IS NOT DISTINCT FROM corrected.report_date
    AND reported.ward IS NOT DISTINCT FROM corrected.ward
WHERE (reported.volume, reported.flagged, reported.headline)
    IS DISTINCT FROM (corrected.volume, corrected.flagged, corrected.headline)
