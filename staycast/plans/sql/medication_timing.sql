SELECT admission_id, coalesce(sum(delay), 0) / 1e6 AS medication_delays_seconds,
       coalesce(sum(recording) FILTER (recording > 0), 0) / 1e6 AS medication_duration_seconds,
       medication_delays_seconds / 3600 AS medication_delays_hours,
       medication_duration_seconds / 3600 AS medication_duration_hours
FROM admission LEFT JOIN $medication_events USING (admission_id)
GROUP BY admission_id
