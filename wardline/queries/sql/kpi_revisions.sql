WITH admissions AS (FROM bronze_admissions WHERE loaded_at < '2025-04-01 06:00:00Z'),
bed_events AS (FROM bronze_bed_events WHERE loaded_at < '2025-04-01 06:00:00Z'),
published AS (
    WITH bronze_admissions AS (FROM admissions), bronze_bed_events AS (FROM bed_events)
    FROM (${gold_refresh}) WHERE report_date < '2025-04-01'
),
revised AS (FROM (${gold_refresh}) WHERE report_date < '2025-04-01')
SELECT coalesce(published.table_name, revised.table_name) AS table_name,
       coalesce(published.report_date, revised.report_date) AS report_date,
       coalesce(published.ward, revised.ward) AS ward,
       published.volume AS volume_published, revised.volume AS volume_revised,
       published.flagged AS flagged_published, revised.flagged AS flagged_revised,
       published.headline AS headline_published, revised.headline AS headline_revised
FROM published FULL JOIN revised
    ON published.table_name = revised.table_name
    AND published.report_date IS NOT DISTINCT FROM revised.report_date
    AND published.ward IS NOT DISTINCT FROM revised.ward
WHERE (published.volume, published.flagged, published.headline)
    IS DISTINCT FROM (revised.volume, revised.flagged, revised.headline)
