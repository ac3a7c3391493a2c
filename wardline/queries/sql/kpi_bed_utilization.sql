SELECT CAST(event_ts AS DATE) AS report_date, ward,
       count(DISTINCT bed_id) AS total_beds,
       CAST(sum(is_occupied) AS BIGINT) AS occupied_count,
       round(1000 * sum(is_occupied) / nullif(count(bed_id), 0)) / 10 AS utilization_pct,
       count(DISTINCT bed_id) FILTER (status = 'AVAILABLE') AS available_beds
FROM (${fact_bed_utilization})
GROUP BY ALL
