SELECT cohort, admission_id, copy_no, patient_id, first_service, chartdate, procedure_category
FROM $stacked_cohorts WHERE copy_no > 1
