SELECT stay.*, procedure_count, diagnoses_count, first_service, medications_ordered, medications_given,
       readmission_status, duration_seconds, age, gender, duration_hours,
       coalesce(drg_severity, 0) AS drg_severity, coalesce(drg_mortality, 0) AS drg_mortality,
       timing.* EXCLUDE (admission_id)
FROM $clean_admissions stay
NATURAL JOIN $readmission_gaps
NATURAL JOIN $stay_durations
NATURAL JOIN $stay_event_counts
NATURAL JOIN $first_services
NATURAL JOIN $medication_timing timing
NATURAL JOIN patient
NATURAL LEFT JOIN $gravest_drg
