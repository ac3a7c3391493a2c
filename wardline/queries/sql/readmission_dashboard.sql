SELECT row_number() OVER (ORDER BY report_date DESC, readmission_rate_pct DESC, ward NULLS LAST)
           AS dashboard_position,
       *
FROM (${kpi_readmission_risk})
ORDER BY dashboard_position
