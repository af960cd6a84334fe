SELECT admission_id, count(*) AS medications_ordered, count(*) FILTER (given) AS medications_given,
       coalesce(sum(delay), 0) / 3.6e9 AS medication_delays_hours,
       coalesce(sum(recording) FILTER (recording > 0), 0) / 3.6e9 AS medication_duration_hours,
       max(chart_time) AS last_chart_time
FROM $medication_events WHERE admission_id IS NOT NULL
GROUP BY admission_id
