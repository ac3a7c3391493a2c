SELECT CAST(admit_ts AS DATE) AS report_date, ward,
       count(*) AS total_admissions,
       count(*) FILTER (is_30day_readmission) AS readmissions_30day,
       round(1000 * count(*) FILTER (is_30day_readmission) / count(*)) / 10 AS readmission_rate_pct
FROM (${readmission_flags})
GROUP BY ALL
