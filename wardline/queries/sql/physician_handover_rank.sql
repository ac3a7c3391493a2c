WITH RECURSIVE handovers AS (${physician_handovers}), physicians AS (
    SELECT physician_id,
           count(*) FILTER (physician_id = taker) AS handovers_in,
           count(*) FILTER (physician_id = giver) AS handovers_out,
           count(*) OVER () AS n
    FROM (SELECT *, unnest([giver, taker]) AS physician_id FROM handovers)
    GROUP BY physician_id
), scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM physicians
    UNION ALL
    SELECT iteration + 1, physician_id, handovers_in, handovers_out, n,
           0.15 / n + 0.85 * (
               coalesce(passed, 0) + sum(if(handovers_out = 0, score, 0)) OVER () / n
           )
    FROM scores LEFT JOIN (
        SELECT taker, sum(score / handovers_out) AS passed
        FROM scores JOIN handovers ON giver = physician_id
        GROUP BY taker
    ) ON taker = physician_id
    WHERE iteration < 20
)
SELECT physician_id, handovers_in, handovers_out, score FROM scores WHERE iteration = 20
