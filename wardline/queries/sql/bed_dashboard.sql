SELECT row_number() OVER (
           ORDER BY report_date DESC NULLS LAST, utilization_pct DESC NULLS LAST, ward NULLS LAST
       ) AS dashboard_position,
       row_number() OVER (ORDER BY report_date DESC NULLS LAST, ward NULLS LAST) AS report_position,
       *
FROM (${kpi_bed_utilization})
ORDER BY dashboard_position
