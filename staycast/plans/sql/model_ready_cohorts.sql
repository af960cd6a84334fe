SELECT cohort, admission_id, duration_hours, procedure_count, diagnoses_count, medications_ordered,
       medications_given, readmission_status, age, drg_severity, drg_mortality, medication_delays_hours,
       medication_duration_hours, max_bmi, min_bmi, weight, height, sbp, dbp, stay.map,
       [name FOR name IN indicators
        IF name NOT IN ('admission_location_INFORMATION NOT AVAILABLE', 'insurance_No charge')] AS indicators
FROM $clean_cohorts stay
JOIN $apply_one_hot USING (cohort, admission_id)
ANTI JOIN (SELECT * FROM $flag_outliers WHERE is_outlier) USING (cohort, admission_id)
