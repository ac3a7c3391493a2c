WITH by_day AS (
    SELECT *, unnest(range(date_trunc('day', admit_ts), discharge_ts, INTERVAL 1 DAY)) AS midnight
    FROM (${fact_admissions})
    WHERE discharge_ts > admit_ts AND discharge_ts <= admit_ts + INTERVAL 365 DAYS
), presence AS (
    SELECT ward, midnight, greatest(admit_ts, midnight) AS since,
           least(discharge_ts, midnight + INTERVAL 1 DAY) AS until
    FROM by_day
)
SELECT CAST(midnight AS DATE) AS report_date, ward,
       count(*) FILTER (since = midnight) AS midnight_census,
       max((
           SELECT count(*) FROM presence AS other
           WHERE other.ward IS NOT DISTINCT FROM stay.ward AND other.midnight = stay.midnight
               AND other.since <= stay.since AND stay.since < other.until
       )) AS peak_census,
       sum(date_diff('microsecond', since, until)) / 3600e6 AS patient_hours
FROM presence AS stay
GROUP BY midnight, ward
