WITH followed_up AS (
    SELECT physician_id,
           CAST(coalesce(days_to_next_admission <= 30, false) AS INTEGER) AS followed,
           avg(followed) OVER (PARTITION BY split_part(diagnosis_code, '.', 1)) AS category_rate
    FROM (${ordered_stays})
    WHERE patient_id IS NOT NULL AND discharge_ts IS NOT NULL
)
SELECT physician_id,
       count(*) AS discharges,
       CAST(sum(followed) AS BIGINT) AS observed,
       sum(category_rate) AS expected,
       observed / nullif(expected, 0) AS observed_to_expected
FROM followed_up
GROUP BY physician_id
