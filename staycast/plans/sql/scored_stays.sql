-- The stays that the base cohort's models score, with their split.
SELECT admission_id, coalesce(split, 'outlier') AS split, stay.duration_hours, patient_id, admission_time,
       discharge_time, recoded.admission_type
FROM $clean_cohorts stay
JOIN $recode_cohorts recoded USING (cohort, admission_id)
LEFT JOIN $split_train_test USING (cohort, admission_id)
WHERE cohort = 'base'
