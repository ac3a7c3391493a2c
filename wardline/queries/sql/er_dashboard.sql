SELECT row_number() OVER (ORDER BY report_date DESC) AS dashboard_position, *
FROM (${kpi_er_wait_times})
ORDER BY dashboard_position
