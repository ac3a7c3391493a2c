SELECT 'kpi_bed_utilization' AS table_name, report_date, ward,
       total_beds AS volume, occupied_count AS flagged, utilization_pct AS headline
FROM (${kpi_bed_utilization})
UNION ALL
SELECT 'kpi_er_wait_times', report_date, NULL,
       er_admission_count, long_stays_over_24h, avg_los_hours
FROM (${kpi_er_wait_times})
UNION ALL
SELECT 'kpi_readmission_risk', report_date, ward,
       total_admissions, readmissions_30day, readmission_rate_pct
FROM (${kpi_readmission_risk})
