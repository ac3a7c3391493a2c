WITH daily AS (
    SELECT CAST(admit_ts AS DATE) AS report_date, ward, count(*) AS admissions
    FROM (${fact_admissions})
    WHERE admit_ts IS NOT NULL
    GROUP BY ALL
)
SELECT today.report_date, today.ward, today.admissions,
       avg(coalesce(past.admissions, 0)) AS baseline_mean,
       stddev_pop(coalesce(past.admissions, 0)) AS baseline_sd,
       (today.admissions - baseline_mean) / nullif(baseline_sd, 0) AS z_score,
       CAST(count(past.admissions) AS INTEGER) AS active_days
FROM (SELECT *, CAST(unnest(range(1, 29)) AS INTEGER) AS days_ago FROM daily) AS today
LEFT JOIN daily AS past
    ON past.ward IS NOT DISTINCT FROM today.ward AND past.report_date = today.report_date - days_ago
GROUP BY today.report_date, today.ward, today.admissions
