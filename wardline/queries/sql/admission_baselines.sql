WITH admitted AS (
    SELECT ward, CAST(admit_ts AS DATE) AS admit_date FROM (${fact_admissions})
), baselines AS (
    SELECT ward, count(*) / 151 AS baseline
    FROM admitted
    WHERE ward IS NOT NULL AND admit_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
    GROUP BY ward
), days_ahead AS (
    SELECT *, DATE '2025-06-01' + CAST(unnest(range(14)) AS INTEGER) AS forecast_date FROM baselines
)
SELECT days_ahead.ward, forecast_date, count(admit_date) AS actual_admissions, baseline
FROM days_ahead LEFT JOIN admitted ON admitted.ward = days_ahead.ward AND admit_date = forecast_date
GROUP BY ALL
