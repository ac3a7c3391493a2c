WITH kpi AS (${kpi_readmission_risk}), pairs AS (
    SELECT today.report_date, today.ward, today.report_date - past.report_date AS days_ago,
           past.total_admissions AS admissions, past.readmissions_30day AS readmissions
    FROM kpi AS today JOIN kpi AS past ON today.ward IS NOT DISTINCT FROM past.ward
    WHERE days_ago BETWEEN 0 AND 55
)
SELECT report_date, ward,
       CAST(sum(admissions) FILTER (days_ago < 28) AS BIGINT) AS admissions_28d,
       CAST(sum(readmissions) FILTER (days_ago < 28) AS BIGINT) AS readmissions_28d,
       100 * readmissions_28d / admissions_28d AS rate_28d_pct,
       100 * sum(readmissions) FILTER (days_ago >= 28) / sum(admissions) FILTER (days_ago >= 28)
           AS prior_rate_28d_pct
FROM pairs
GROUP BY report_date, ward
