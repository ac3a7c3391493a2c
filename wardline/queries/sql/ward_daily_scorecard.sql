WITH wards AS (
    SELECT coalesce(beds.report_date, stays.report_date) AS report_date,
           coalesce(beds.ward, stays.ward) AS ward,
           total_beds, utilization_pct,
           coalesce(total_admissions, 0) AS total_admissions, readmission_rate_pct
    FROM (${kpi_bed_utilization}) AS beds
    FULL JOIN (${kpi_readmission_risk}) AS stays
        ON beds.report_date = stays.report_date AND beds.ward IS NOT DISTINCT FROM stays.ward
)
SELECT wards.*, CASE WHEN ward = 'Emergency' THEN long_stays_over_24h END AS long_stays_over_24h
FROM wards LEFT JOIN (${kpi_er_wait_times}) USING (report_date)
