WITH unseen AS (
    SELECT arrived.* EXCLUDE (message_id)
    FROM (${ingest_bed_events}) AS arrived
    ANTI JOIN bronze_bed_events AS stored ON arrived.event_id IS NOT DISTINCT FROM stored.event_id
), deliveries AS (
    FROM bronze_bed_events UNION ALL FROM unseen
), touched AS (
    WITH bronze_bed_events AS (FROM unseen)
    SELECT DISTINCT CAST(event_ts AS DATE) AS touched_date FROM (${fact_bed_utilization})
)
SELECT *, EXISTS (FROM touched WHERE touched_date IS NOT DISTINCT FROM report_date) AS day_rewritten
FROM (WITH bronze_bed_events AS (FROM deliveries) FROM (${kpi_bed_utilization}))
