SELECT (row_number() OVER (ORDER BY patient_id, admission_id, first_service NULLS LAST))::INTEGER AS row_no, *
FROM $base_cohort QUALIFY row_no <= 5
