WITH deliveries AS (${old_and_new_admissions}),
     earlier AS (${kpi_readmission_risk}),
     later AS (WITH bronze_admissions AS (FROM deliveries) FROM (${kpi_readmission_risk}))
SELECT coalesce(earlier.report_date, later.report_date) AS report_date,
       coalesce(earlier.ward, later.ward) AS ward,
       coalesce(earlier.total_admissions, 0) AS admissions_before,
       coalesce(later.total_admissions, 0) AS admissions_after,
       coalesce(earlier.readmissions_30day, 0) AS readmissions_before,
       coalesce(later.readmissions_30day, 0) AS readmissions_after
FROM earlier FULL JOIN later
    ON earlier.report_date = later.report_date AND earlier.ward IS NOT DISTINCT FROM later.ward
WHERE admissions_before <> admissions_after OR readmissions_before <> readmissions_after
