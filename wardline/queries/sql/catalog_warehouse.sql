WITH admissions AS (${old_and_new_admissions}), bed_events AS (${old_and_new_bed_events})
FROM (
    WITH bronze_admissions AS (FROM admissions), bronze_bed_events AS (FROM bed_events)
    SELECT 'kpi_bed_utilization' AS table_name, * EXCLUDE (report_position) FROM (${bed_dashboard})
    UNION ALL BY NAME
    SELECT 'kpi_er_wait_times' AS table_name, * FROM (${er_dashboard})
    UNION ALL BY NAME
    SELECT 'kpi_readmission_risk' AS table_name, * FROM (${readmission_dashboard})
)
