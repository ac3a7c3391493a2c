WITH occupations AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, event_id NULLS LAST) AS place,
           ${is_unidentified} AS unidentified
    FROM (${held_statuses})
    WHERE status = 'OCCUPIED'
)
SELECT this.event_id, this.patient_id, this.bed_id, this.ward, this.event_ts,
       other.bed_id AS other_bed_id,
       date_diff('microsecond', this.event_ts, least(this.held_until, other.held_until))
           / 3600e6 AS overlap_hours,
       this.unidentified, this.event_ts > other.event_ts + INTERVAL 30 DAYS AS doubtful
FROM occupations AS this JOIN occupations AS other
    ON other.patient_id = this.patient_id AND other.place < this.place
    AND other.held_until > this.event_ts
QUALIFY row_number() OVER (
    PARTITION BY this.place ORDER BY other.held_until DESC, other.bed_id DESC
) = 1
