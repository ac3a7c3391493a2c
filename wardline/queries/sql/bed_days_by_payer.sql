WITH stays AS (${fact_admissions}), occupations AS (
    SELECT *, (
        SELECT insurance_type FROM stays
        WHERE stays.patient_id = held.patient_id AND admit_ts <= held.event_ts
            AND insurance_type IS NOT NULL
        ORDER BY admit_ts DESC, stays.event_id DESC NULLS LAST
        LIMIT 1
    ) AS insurance_type
    FROM (${graded_periods}) AS held
    WHERE status = 'OCCUPIED'
), by_month AS (
    SELECT *, date_diff(
        'microsecond', greatest(period_start, since), least(period_end, since + INTERVAL 1 MONTH)
    ) / 86400e6 AS used
    FROM (
        SELECT *,
               unnest(range(date_trunc('month', period_start), period_end, INTERVAL 1 MONTH)) AS since
        FROM occupations
    )
)
SELECT CAST(since AS DATE) AS month_start, ward, insurance_type,
       sum(used) AS bed_days, sum(if(doubtful, used, 0)) AS doubtful_bed_days
FROM by_month
GROUP BY ALL
