WITH measured AS (
    SELECT *, round(length_of_stay_hours * 3600) AS seconds,
           quantile_disc(seconds, 0.25) OVER (PARTITION BY ward) AS lower_quartile,
           quantile_disc(seconds, 0.75) OVER (PARTITION BY ward) AS upper_quartile,
           upper_quartile + 1.5 * (upper_quartile - lower_quartile) AS fence
    FROM (${fact_admissions})
    WHERE length_of_stay_hours >= 0
)
SELECT event_id, patient_id, ward, length_of_stay_hours, fence / 3600 AS fence_hours
FROM measured
WHERE seconds > fence
