WITH visits AS (
    SELECT *, isodow(admit_ts) AS weekday_no, hour(admit_ts) AS hour_of_day
    FROM (${fact_admissions})
    WHERE ward = 'Emergency'
), slots AS (
    SELECT CAST(slot // 24 + 1 AS INTEGER) AS weekday_no, CAST(slot % 24 AS INTEGER) AS hour_of_day
    FROM range(168) AS whole_week(slot)
)
SELECT weekday_no, hour_of_day,
       count(admit_ts) AS arrivals,
       count(*) FILTER (length_of_stay_hours > 24) AS long_stays_over_24h,
       100 * count(admit_ts) / nullif(sum(count(admit_ts)) OVER (), 0) AS share_pct
FROM slots LEFT JOIN visits USING (weekday_no, hour_of_day)
GROUP BY weekday_no, hour_of_day
