SELECT CAST(admit_ts AS DATE) AS report_date,
       count(*) AS er_admission_count,
       round(sum(seconds) / (360 * count(seconds))) / 10 AS avg_los_hours,
       round(quantile_disc(seconds, 0.5) / 360) / 10 AS median_los_hours,
       round(quantile_disc(seconds, 0.9) / 360) / 10 AS p90_los_hours,
       count(*) FILTER (length_of_stay_hours > 24) AS long_stays_over_24h
FROM (SELECT *, round(length_of_stay_hours * 3600) AS seconds FROM (${fact_admissions}))
WHERE ward = 'Emergency' AND admit_ts IS NOT NULL
GROUP BY ALL
