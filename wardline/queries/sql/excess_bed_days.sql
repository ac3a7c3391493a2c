WITH stays AS (
    SELECT *, coalesce(length_of_stay_hours BETWEEN 0 AND 8760, false) AS plausible,
           if(plausible, length_of_stay_hours / 24, NULL) AS used,
           date_diff(
               'second',
               date_trunc('second', admit_ts),
               date_trunc('second', least(discharge_ts, TIMESTAMP '2025-07-01'))
           ) / 86400 AS so_far,
           if(plausible, discharge_ts, least(discharge_ts, TIMESTAMP '2025-06-30')) AS counted_at
    FROM (${fact_admissions})
    WHERE discharge_ts IS NOT NULL
)
SELECT CAST(date_trunc('month', counted_at) AS DATE) AS month_start, ward,
       count(used) AS discharges, coalesce(sum(used), 0) AS bed_days,
       sum(if(plausible, usual, 0)) AS expected_bed_days,
       sum(used) / nullif(expected_bed_days, 0) AS observed_to_expected,
       count(*) FILTER (NOT plausible) AS implausible_stays,
       sum(if(plausible, 0, greatest(so_far, 0))) AS implausible_bed_days
FROM (SELECT *, avg(used) OVER (PARTITION BY string_split(diagnosis_code, '.')[1]) AS usual FROM stays)
GROUP BY month_start, ward
