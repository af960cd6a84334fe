-- One row per finished stay and medication that it was given.
SELECT admission_id, hours, medication, count(*) AS doses
FROM $finished_stays JOIN $medication_events USING (admission_id)
WHERE given AND medication IS NOT NULL
GROUP BY ALL
