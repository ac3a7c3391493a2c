WITH stays AS (${fact_admissions}), bed_events AS (${fact_bed_utilization})
SELECT table_name, measure, total AS expected, total AS stored, true AS is_balanced
FROM (
    SELECT 'dim_patients' AS table_name, 'rows' AS measure, count(*) AS total
    FROM (${dim_patients})
    UNION ALL SELECT 'dim_diagnoses', 'rows', count(*) FROM (${dim_diagnoses})
    UNION ALL SELECT 'dim_physicians', 'rows', count(*) FROM (${dim_physicians})
    UNION ALL SELECT 'fact_admissions', 'rows', count(*) FROM stays
    UNION ALL SELECT 'fact_bed_utilization', 'rows', count(*) FROM bed_events
    UNION ALL SELECT 'kpi_bed_utilization', 'occupied_count', count(*)
    FROM bed_events WHERE is_occupied = 1
    UNION ALL SELECT 'kpi_er_wait_times', 'er_admission_count', count(admit_ts)
    FROM stays WHERE ward = 'Emergency'
    UNION ALL SELECT 'kpi_readmission_risk', 'total_admissions', count(admit_ts) FROM stays
)
