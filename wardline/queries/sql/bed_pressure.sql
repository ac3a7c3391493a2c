-- Counts the ward's beds anew at every moment at which a status or a day starts or ends.
WITH by_day AS (
    SELECT *, unnest(range(date_trunc('day', period_start), period_end, INTERVAL 1 DAY)) AS midnight
    FROM (${graded_periods})
), pieces AS (
    SELECT ward, midnight, status, doubtful, greatest(period_start, midnight) AS since,
           least(period_end, midnight + INTERVAL 1 DAY) AS until
    FROM by_day
), moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY ward, midnight ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT ward, midnight, unnest([since, until]) AS moment FROM pieces)
), levels AS (
    SELECT moments.*, count(*) AS beds,
           count(*) FILTER (status = 'OCCUPIED') AS occupied,
           count(*) FILTER (status = 'AVAILABLE') AS available,
           count(*) FILTER (doubtful) AS silent
    FROM moments JOIN pieces
        ON pieces.ward IS NOT DISTINCT FROM moments.ward AND pieces.midnight = moments.midnight
        AND since <= moment AND moment < until
    GROUP BY ALL
)
SELECT CAST(midnight AS DATE) AS report_date, ward,
       max(occupied) AS most_occupied, min(available) AS fewest_available,
       max(100 * occupied / beds) AS peak_occupancy_pct,
       sum(if(100 * occupied >= 85 * beds, date_diff('microsecond', moment, next_moment), 0))
           / 3600e6 AS crowded_hours,
       max(silent) AS most_doubtful
FROM levels
GROUP BY midnight, ward
