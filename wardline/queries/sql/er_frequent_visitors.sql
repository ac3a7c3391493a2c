WITH visits AS (
    SELECT *,
           count(*) OVER (
               PARTITION BY patient_id ORDER BY admit_ts
               RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND CURRENT ROW
           ) AS recent
    FROM (${fact_admissions})
    WHERE ward = 'Emergency' AND patient_id IS NOT NULL AND admit_ts IS NOT NULL
)
SELECT patient_id, count(*) AS er_visits, max(recent) AS peak_visits_90d,
       min(admit_ts) FILTER (recent >= 4) AS first_reached_ts
FROM visits
GROUP BY patient_id
HAVING max(recent) >= 4
