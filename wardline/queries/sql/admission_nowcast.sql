WITH known AS (
    SELECT ward, CAST(admit_ts AS DATE) AS report_date, DATE '2025-07-01' - report_date AS days_old,
           CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) - report_date AS days_late
    FROM (${full_stays})
    WHERE admit_ts < '2025-07-01' AND loaded_at < '2025-07-01 00:00:00Z'
), recent AS (
    SELECT report_date, ward, days_old, count(*) AS known_admissions
    FROM known WHERE days_old <= 90 GROUP BY ALL
)
SELECT *, known_admissions / nullif(completeness, 0) AS expected_admissions
FROM (
    SELECT report_date, ward, known_admissions,
           (
               SELECT avg(CAST(settled.days_late < recent.days_old AS INTEGER))
               FROM known AS settled WHERE settled.days_old > 90
           ) AS completeness
    FROM recent
)
