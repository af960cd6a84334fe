SELECT * EXCLUDE (medication_delays_seconds, medication_duration_seconds, medication_delays_hours,
                  medication_duration_hours)
FROM $base_cohort
WHERE admission_id IN (
    SELECT admission_id FROM $gravest_drg WHERE drg_severity IS NOT NULL AND drg_mortality IS NOT NULL
)
