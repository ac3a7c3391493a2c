WITH stays AS (
    SELECT ward, coalesce(discharge_ts < '2025-06-01', false) AS has_left,
           CAST(discharge_ts AS DATE) - CAST(admit_ts AS DATE) AS nights,
           DATE '2025-06-01' - CAST(admit_ts AS DATE) AS so_far,
           coalesce(discharge_ts, TIMESTAMP '2025-06-01') > admit_ts + INTERVAL 365 DAYS AS too_long
    FROM (${fact_admissions})
    WHERE admit_ts < '2025-06-01'
), leaving AS (
    SELECT ward, nights, departures / (
        SELECT count(*) FROM stays AS other
        WHERE other.ward IS NOT DISTINCT FROM gone.ward
            AND if(other.has_left, other.nights >= gone.nights, other.so_far > gone.nights)
    ) AS chance
    FROM (SELECT ward, nights, count(*) AS departures FROM stays WHERE has_left GROUP BY ALL) AS gone
)
SELECT ward, days_ahead, count(*) AS inpatients,
       sum(coalesce((
           SELECT product(1 - chance) FROM leaving
           WHERE leaving.ward IS NOT DISTINCT FROM inpatient.ward
               AND leaving.nights BETWEEN inpatient.so_far AND inpatient.so_far + days_ahead - 1
       ), 1)) AS expected_remaining,
       count(*) FILTER (nights IS NULL OR nights >= so_far + days_ahead) AS actual_remaining,
       count(*) FILTER (nights IS NULL) AS open_stays,
       count(*) FILTER (too_long) AS implausible_stays
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_ahead FROM stays WHERE NOT has_left
) AS inpatient
GROUP BY ward, days_ahead
