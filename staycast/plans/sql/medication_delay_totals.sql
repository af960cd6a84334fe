SELECT admission_id, count(*) AS events, count(delay) AS timed_events,
       count(*) FILTER (delay < 0) AS early_events, sum(delay) / 1e6 AS delay_seconds
FROM $medication_events SEMI JOIN admission USING (admission_id)
GROUP BY admission_id
