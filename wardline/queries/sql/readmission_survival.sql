WITH followed AS (
    SELECT ward,
           coalesce(next_admit_ts < TIMESTAMP '2025-07-01', false) AS came_back,
           if(came_back, next_admit_ts, TIMESTAMP '2025-07-01') AS until,
           greatest(ceil(date_diff('microsecond', discharge_ts, until) / 86400e6), 0) AS last_day
    FROM (${ordered_stays})
    WHERE patient_id IS NOT NULL AND discharge_ts < TIMESTAMP '2025-07-01'
), life_table AS (
    SELECT ward, day_no,
           count(*) FILTER (last_day >= day_no) AS at_risk,
           count(*) FILTER (last_day = day_no AND came_back) AS returned,
           count(*) FILTER (last_day = day_no AND NOT came_back) AS censored
    FROM (SELECT *, CAST(unnest(range(91)) AS INTEGER) AS day_no FROM followed)
    GROUP BY ALL
)
SELECT *,
       product(1 - returned / greatest(at_risk, 1)) OVER (PARTITION BY ward ORDER BY day_no)
           AS survival
FROM life_table
