WITH months AS (
    SELECT CAST(date_trunc('month', admit_ts) AS DATE) AS month_start, ward,
           count(*) AS total_admissions,
           count(*) FILTER (is_30day_readmission) AS readmissions_30day
    FROM (${readmission_flags})
    GROUP BY ALL
)
SELECT *,
       100 * readmissions_30day / total_admissions AS readmission_rate_pct,
       100 * sum(readmissions_30day) OVER same_month / sum(total_admissions) OVER same_month
           AS month_rate_pct,
       CAST(rank() OVER (same_month ORDER BY readmissions_30day / total_admissions DESC) AS INTEGER)
           AS rate_rank
FROM months
WINDOW same_month AS (PARTITION BY month_start)
