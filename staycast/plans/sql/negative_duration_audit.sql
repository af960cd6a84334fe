SELECT admission_id, count(recording) AS timed_events, count(*) FILTER (recording < 0) AS negative_events,
       sum(recording) / 1e6 AS total_seconds
FROM $medication_events SEMI JOIN admission USING (admission_id)
GROUP BY admission_id HAVING total_seconds < 0
