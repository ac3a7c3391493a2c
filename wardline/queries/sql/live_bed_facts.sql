${fact_bed_utilization}
