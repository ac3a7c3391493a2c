WITH RECURSIVE handovers AS (${physician_handovers}), linked AS (
    SELECT giver AS physician_id, taker AS colleague
    FROM (FROM handovers UNION ALL SELECT taker, giver, patient_id FROM handovers)
    GROUP BY ALL
    HAVING count(DISTINCT patient_id) >= 3
), connected AS (
    SELECT physician_id, physician_id AS reached
    FROM (${fact_admissions})
    WHERE physician_id IS NOT NULL
    UNION
    SELECT connected.physician_id, colleague
    FROM connected JOIN linked ON linked.physician_id = reached
)
SELECT physician_id, min(reached) AS team_id, count(*) AS team_size,
       (SELECT count(*) FROM linked WHERE linked.physician_id = connected.physician_id) AS links
FROM connected
GROUP BY physician_id
