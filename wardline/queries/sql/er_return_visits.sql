SELECT CAST(date_trunc('week', discharge_ts) AS DATE) AS week_start,
       count(*) FILTER (kind = 'followed') AS sent_home,
       count(*) FILTER (came_back) AS returned,
       count(*) FILTER (came_back AND next_ward = 'Emergency') AS returned_to_er,
       100 * returned / nullif(sent_home, 0) AS return_rate_pct,
       count(*) FILTER (kind = 'unidentified') AS unidentified,
       count(*) FILTER (kind = 'too recent') AS too_recent
FROM (
    SELECT *,
           CASE
               WHEN ${is_unidentified} THEN 'unidentified'
               WHEN next_admit_ts <= discharge_ts THEN 'transferred'
               WHEN discharge_ts > TIMESTAMP '2025-06-28' THEN 'too recent'
               ELSE 'followed'
           END AS kind,
           kind = 'followed' AND next_admit_ts <= discharge_ts + INTERVAL 72 HOURS AS came_back
    FROM (${ordered_stays})
)
WHERE ward = 'Emergency' AND patient_id IS NOT NULL AND discharge_ts IS NOT NULL
    AND kind != 'transferred'
GROUP BY week_start
