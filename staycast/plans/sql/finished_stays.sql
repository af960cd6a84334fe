-- Stays with both times in the right order, with their hours and their greatest severity.
SELECT stay.*, duration_hours::DOUBLE AS hours,
       (SELECT coalesce(max(drg_severity), 0) FROM drg_code WHERE admission_id = stay.admission_id) AS severity
FROM admission stay JOIN $stay_durations USING (admission_id)
WHERE duration_hours IS NOT NULL
